-- The provider of each accepted record, unless the dimension knows it.
-- uses: accepted_records
WITH candidates AS (
    SELECT arrived_at, left(provider_tax_id, 9) AS tax_id,
           provider_first_name || ' ' || provider_last_name AS provider_name,
           provider_address1 AS address1, provider_address2 AS address2, left(provider_city, 15) AS city,
           provider_state AS state, left(provider_zip, 5) AS zip
    FROM accepted_records
)
SELECT * FROM candidates c
ANTI JOIN provider_stage s
    ON upper(rtrim(s.provider_name, ' ')) = upper(rtrim(c.provider_name, ' '))
    AND upper(rtrim(s.address1, ' ')) = upper(rtrim(c.address1, ' '))
    AND upper(rtrim(s.tax_id, ' ')) = upper(rtrim(c.tax_id, ' '))
