-- uses: bill_import_end_to_end, bill_totals
WITH purged AS (
    SELECT control_number, count(*) AS n, sum(total_allowed)::DECIMAL(19, 4) AS allowed_before
    FROM bills
    WHERE batch_id = -18 AND control_number IS NOT NULL
    GROUP BY ALL
), reloaded AS (
    SELECT bill_number AS control_number, 1::BIGINT AS n, t.total_allowed AS allowed_after
    FROM bill_import_end_to_end
    JOIN bill_totals t USING (bill_number)
    ANTI JOIN bills b ON b.account_number = bill_number || '-01' AND b.batch_id IS DISTINCT FROM -18
    WHERE outcome IN ('loaded', 'already_loaded')
)
SELECT control_number, coalesce(purged.n, 0) AS n_before, coalesce(reloaded.n, 0) AS n_after,
       allowed_before, allowed_after,
       CASE
           WHEN n_before = 0 THEN 'added'
           WHEN n_after = 0 THEN 'dropped'
           WHEN n_before = n_after AND allowed_before = allowed_after THEN 'same'
           ELSE 'changed'
       END AS change
FROM purged
FULL JOIN reloaded USING (control_number)
