-- uses: bill_totals
WITH stored AS (
    SELECT b.control_number, l.final_allowance FROM bills b JOIN bill_lines l ON l.claim_bill_id = b.id
), compared AS (
    SELECT bill_number, n_lines AS staged_lines, total_allowed AS staged_allowed,
           (SELECT count(*) FROM bills WHERE control_number = bill_number) AS n_bills,
           (SELECT sum(total_allowed) FROM bills WHERE control_number = bill_number)::DECIMAL(19, 4) AS bill_allowed,
           (SELECT count(*) FROM stored WHERE control_number = bill_number) AS stored_lines,
           (SELECT sum(final_allowance) FROM stored WHERE control_number = bill_number)::DECIMAL(19, 4) AS line_allowed
    FROM bill_totals
)
SELECT *,
       CASE
           WHEN n_bills = 0 THEN 'not_loaded'
           WHEN n_bills > 1 THEN 'loaded_twice'
           WHEN stored_lines = 0 THEN 'no_lines'
           WHEN stored_lines <> staged_lines THEN 'line_count_differs'
           WHEN bill_allowed IS DISTINCT FROM staged_allowed OR line_allowed IS DISTINCT FROM staged_allowed
               THEN 'amount_differs'
           WHEN NOT EXISTS (
               SELECT * FROM bills b JOIN bill_notes ON claim_bill_id = b.id WHERE control_number = bill_number
           ) THEN 'no_note'
           ELSE 'complete'
       END AS status
FROM compared
