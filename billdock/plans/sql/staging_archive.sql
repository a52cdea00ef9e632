-- uses: matched_headers, bill_totals
WITH per_bill AS (
    SELECT bill_number, count(*) AS n_headers, count(*) - count(claim_id) AS n_missing, n_lines AS n_details
    FROM matched_headers
    JOIN bill_totals USING (bill_number)
    GROUP BY ALL
)
SELECT unnest([-25, -26])::BIGINT AS load_batch_id, * FROM per_bill
