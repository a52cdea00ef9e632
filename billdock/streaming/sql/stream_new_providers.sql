-- uses: unknown_provider_records
SELECT upper(rtrim(provider_name, ' ')) AS provider_name, upper(rtrim(address1, ' ')) AS address1,
       upper(rtrim(tax_id, ' ')) AS tax_id, min(arrived_at) AS first_seen, max(arrived_at) AS last_seen,
       count(*) AS n_records
FROM unknown_provider_records
GROUP BY 1, 2, 3
