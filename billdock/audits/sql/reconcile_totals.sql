-- `least` and `greatest` skip nulls, so they differ just when two known amounts do.
-- uses: staged_allowed_totals, loaded_line_totals
SELECT bill_number, b.account_number, staged_allowed, b.total_allowed AS bill_allowed, line_allowed
FROM staged_allowed_totals
JOIN bills b ON b.control_number = bill_number AND b.batch_id = -18
LEFT JOIN loaded_line_totals l ON l.control_number = bill_number
WHERE least(staged_allowed, bill_allowed, line_allowed) < greatest(staged_allowed, bill_allowed, line_allowed)
ORDER BY b.account_number NULLS FIRST
