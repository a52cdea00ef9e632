-- The accepted records whose own claim number has no claim.
-- uses: accepted_records, eligible_claims
SELECT * FROM accepted_records ANTI JOIN eligible_claims ON claim_key = upper(claim_number)
