-- uses: accepted_records
WITH sides AS (
    SELECT bill_number, sequence_no, true AS staged, allowed_amount AS amount
    FROM accepted_records
    SEMI JOIN bills ON control_number = bill_number
    UNION ALL
    SELECT b.control_number, l.line_sequence_no, false, l.final_allowance
    FROM bills b
    JOIN bill_lines l ON l.claim_bill_id = b.id
    SEMI JOIN accepted_records ON bill_number = b.control_number
)
SELECT bill_number, sequence_no, count(*) FILTER (staged) AS n_staged, count(*) FILTER (NOT staged) AS n_stored,
       (sum(amount) FILTER (staged))::DECIMAL(19, 4) AS staged_allowed,
       (sum(amount) FILTER (NOT staged))::DECIMAL(19, 4) AS stored_allowed,
       CASE
           WHEN n_stored = 0 THEN 'missing'
           WHEN n_staged = 0 THEN 'extra'
           WHEN n_staged <> n_stored THEN 'count_differs'
           WHEN staged_allowed IS DISTINCT FROM stored_allowed THEN 'amount_differs'
       END AS problem
FROM sides
GROUP BY bill_number, sequence_no
HAVING problem IS NOT NULL
