SELECT *, (SELECT count(*) FROM providers WHERE starts_with(tax_id, '070000417')) AS n_published
FROM provider_stage
WHERE rtrim(tax_id, ' ') = '070000417'
