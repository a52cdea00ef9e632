SELECT b.id, coalesce(min(p.id), -1) AS provider_id, count(p.id) AS n_candidates
FROM bills b
LEFT JOIN providers p
    ON nullif(upper(rtrim(left(p.tax_id, 9), ' ')), '') = upper(rtrim(b.source_provider_tax_id, ' '))
    AND nullif(upper(rtrim(p.billing_zip, ' ')), '') = upper(rtrim(b.source_provider_zip, ' '))
    AND starts_with(upper(rtrim(b.source_provider_address, ' ')), nullif(upper(rtrim(p.billing_address1, ' ')), ''))
WHERE b.provider_id = -1 OR b.provider_id IS NULL
GROUP BY b.id
