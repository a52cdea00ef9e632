-- uses: matched_headers
SELECT * EXCLUDE (claim_bill_id) FROM matched_headers
