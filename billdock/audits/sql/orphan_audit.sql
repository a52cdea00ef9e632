SELECT 'bill_lines.claim_bill_id' AS reference, l.id AS row_id, claim_bill_id AS missing_id
FROM bill_lines l ANTI JOIN bills b ON b.id = claim_bill_id
UNION ALL
SELECT 'bill_notes.claim_bill_id', n.id, claim_bill_id FROM bill_notes n ANTI JOIN bills b ON b.id = claim_bill_id
UNION ALL
SELECT 'bill_ext.claim_bill_id', claim_bill_id, claim_bill_id FROM bill_ext ANTI JOIN bills b ON b.id = claim_bill_id
UNION ALL
SELECT 'bills.claim_id', b.id, claim_id FROM bills b ANTI JOIN claims c ON c.id = claim_id
UNION ALL
SELECT 'bills.batch_id', b.id, batch_id FROM bills b ANTI JOIN import_batches i ON i.id = batch_id
UNION ALL
SELECT 'claims.client_id', c.id, client_id FROM claims c ANTI JOIN client_accounts a ON a.id = client_id
UNION ALL
SELECT 'import_batches.client_id', i.id, client_id FROM import_batches i ANTI JOIN client_accounts a ON a.id = client_id
