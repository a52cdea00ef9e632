WITH children AS (
    SELECT 'bill_lines' AS table_name, claim_bill_id, units FROM bill_lines
    UNION ALL SELECT 'bill_ext', claim_bill_id, NULL FROM bill_ext
    UNION ALL SELECT 'bill_notes', claim_bill_id, NULL FROM bill_notes
    UNION ALL SELECT 'bills', id, NULL FROM bills
), moved AS (
    SELECT table_name, batch_id, units, batch_id IS DISTINCT FROM -18 AS stays,
           if(batch_id IN (-9, -10), round(units * 0.01, 4), units)::DECIMAL(19, 4) AS rescaled
    FROM children
    LEFT JOIN bills ON id = claim_bill_id
)
SELECT table_name, batch_id, count(*) AS n_before, count(*) FILTER (stays) AS n_after,
       sum(units)::DECIMAL(19, 4) AS units_before,
       (sum(rescaled) FILTER (stays))::DECIMAL(19, 4) AS units_after,
       bool_or(NOT stays OR units IS DISTINCT FROM rescaled) AS touched
FROM moved
GROUP BY table_name, batch_id
