-- The features by which providers are sorted into peer groups.
SELECT provider, count(*) AS n_lines,
       ln(n_lines / count(DISTINCT b.id)) AS log_lines_per_bill,
       ln(avg(charges)) AS log_mean_charge,
       sum(coalesce(final_allowance, 0))::DOUBLE / sum(charges)::DOUBLE AS allowed_share
FROM bill_lines
JOIN bills b ON b.id = claim_bill_id
WHERE charges > 0 AND provider <> ''
GROUP BY provider
