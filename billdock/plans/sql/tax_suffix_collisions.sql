-- uses: provider_publish
SELECT tax_id, count(*) AS n_providers
FROM (SELECT tax_id FROM providers UNION ALL SELECT tax_id FROM provider_publish)
WHERE regexp_matches(tax_id, '-[0-9]{4}\z')
GROUP BY ALL
HAVING n_providers > 1
