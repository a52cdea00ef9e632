-- uses: staged_allowed_totals, loaded_line_totals
SELECT bill_number, b.account_number, staged_allowed, b.total_allowed AS bill_allowed, line_allowed
FROM staged_allowed_totals
LEFT JOIN bills b ON b.control_number = bill_number AND b.batch_id = -18
LEFT JOIN loaded_line_totals l ON l.control_number = bill_number
WHERE bill_allowed IS DISTINCT FROM staged_allowed OR line_allowed IS DISTINCT FROM staged_allowed
ORDER BY b.account_number NULLS FIRST
