WITH doomed AS (SELECT id AS claim_bill_id FROM bills WHERE batch_id = -18)
SELECT 'import_batches' AS table_name, id AS row_id FROM import_batches WHERE id <> -18
UNION ALL SELECT 'bills', id FROM bills WHERE batch_id IS DISTINCT FROM -18
UNION ALL SELECT 'bill_ext', claim_bill_id FROM bill_ext ANTI JOIN doomed USING (claim_bill_id)
UNION ALL SELECT 'bill_lines', id FROM bill_lines ANTI JOIN doomed USING (claim_bill_id)
UNION ALL SELECT 'bill_notes', id FROM bill_notes ANTI JOIN doomed USING (claim_bill_id)
