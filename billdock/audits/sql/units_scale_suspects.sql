SELECT batch_id, count(*) AS n_lines, count(*) FILTER (round(units, -2) = units) AS n_hundreds,
       min(units) AS min_units, max(units) AS max_units, n_hundreds >= 0.9 * n_lines AS suspect
FROM bill_lines
JOIN bills b ON b.id = claim_bill_id
WHERE units <> 0 AND batch_id IS NOT NULL
GROUP BY batch_id
