-- uses: unknown_providers
SELECT * REPLACE (0 AS is_new) FROM provider_stage
UNION ALL BY NAME
SELECT * EXCLUDE (place, place_in_tax_id), (SELECT coalesce(max(id), 0) FROM provider_stage) + place AS id, 1 AS is_new
FROM unknown_providers
