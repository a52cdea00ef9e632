-- uses: matched_headers, bill_totals
WITH judged AS (
    SELECT bill_number, min(claim_id) AS claim_id,
           CASE
               WHEN count(*) > 1 THEN 'conflict'
               WHEN count(claim_id) = 0 THEN 'no_claim'
               WHEN bill_number || '-01' IN (SELECT account_number FROM bills) THEN 'already_loaded'
               ELSE 'loaded'
           END AS outcome
    FROM matched_headers
    GROUP BY bill_number
), loaded AS (
    SELECT bill_number, claim_id, total_charges, total_allowed, n_lines, 1::BIGINT AS n_notes,
           total_allowed AS line_allowed, true AS has_ext
    FROM judged
    JOIN bill_totals USING (bill_number)
    WHERE outcome = 'loaded'
)
SELECT bill_number, outcome, loaded.* EXCLUDE (bill_number) FROM judged LEFT JOIN loaded USING (bill_number)
