SELECT b.id, batch_id, count(l.id) AS n_lines, total_charges, sum(charges)::DECIMAL(19, 4) AS line_charges,
       total_allowed, sum(final_allowance)::DECIMAL(19, 4) AS line_allowed
FROM bills b
LEFT JOIN bill_lines l ON l.claim_bill_id = b.id
GROUP BY b.id, batch_id, total_charges, total_allowed
HAVING n_lines = 0 OR total_charges IS DISTINCT FROM line_charges OR total_allowed IS DISTINCT FROM line_allowed
