SELECT b.account_number, b.control_number, sum(final_allowance)::DECIMAL(19, 4) AS line_allowed
FROM bills b
JOIN bill_lines ON claim_bill_id = b.id
WHERE batch_id = -18
GROUP BY ALL
