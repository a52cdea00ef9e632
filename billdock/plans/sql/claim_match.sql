-- uses: matched_headers
SELECT claim_bill_id, bill_number, claim_number, claim_id, CASE WHEN claim_id IS NULL THEN true END AS missing_data
FROM matched_headers
