SELECT id, claim_bill_id, line_sequence_no, final_allowance, n_removed
FROM (SELECT min(id) AS id, count(*) - 1 AS n_removed, * EXCLUDE (id) FROM bill_lines GROUP BY ALL)
