-- uses: matched_headers
SELECT bill_number, claim_number, claim_id, CASE WHEN c.client_id = 61 THEN 'POOLED' END AS comment
FROM matched_headers
LEFT JOIN claims c ON c.id = claim_id
