SELECT * FROM bill_lines WHERE claim_bill_id IN (SELECT id FROM bills WHERE batch_id = -18) ORDER BY id LIMIT 1000
