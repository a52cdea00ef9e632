-- uses: matched_headers, bill_totals
SELECT DISTINCT bill_number, claim_id, n_lines, total_charges, total_allowed
FROM matched_headers
JOIN bill_totals USING (bill_number)
WHERE claim_id IS NOT NULL
