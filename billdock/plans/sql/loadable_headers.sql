-- The headers that have a claim and whose account is not stored.
-- uses: matched_headers
SELECT * FROM matched_headers h
ANTI JOIN bills b ON b.account_number = h.bill_number || '-01'
WHERE h.claim_id IS NOT NULL
