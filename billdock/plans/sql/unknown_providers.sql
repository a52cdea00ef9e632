-- The distinct unknown providers, with their place among all of them and among those of their tax id.
-- uses: unknown_provider_records
SELECT *,
       row_number() OVER (ORDER BY tax_id, provider_name, address1, address2, city, state, zip) AS place,
       row_number() OVER (PARTITION BY tax_id ORDER BY provider_name, address1, address2, city, state, zip)
           AS place_in_tax_id
FROM (SELECT DISTINCT * EXCLUDE (arrived_at) FROM unknown_provider_records)
