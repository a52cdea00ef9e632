WITH suffixed AS (
    SELECT left(tax_id, -5) AS stem, try_cast(right(tax_id, 4) AS INTEGER) AS suffix
    FROM providers
    WHERE right(tax_id, 5) SIMILAR TO '-[0-9]{4}'
), known AS (
    SELECT stem AS tax_id FROM suffixed UNION SELECT tax_id FROM provider_stage WHERE tax_id IS NOT NULL
)
SELECT tax_id, count(suffix) AS n_published, coalesce(max(suffix) + 1, 0) AS next_suffix,
       count(suffix) - count(DISTINCT suffix) AS n_collisions
FROM known
LEFT JOIN suffixed ON stem = tax_id
GROUP BY ALL
