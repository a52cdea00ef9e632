WITH expected AS (
    SELECT id, provider_name, tax_id || '-' || coalesce(tax_suffix, '0000') AS expected_tax_id, is_new
    FROM provider_stage
)
SELECT * FROM expected
ANTI JOIN providers
    ON upper(rtrim(tax_id, ' ')) = upper(rtrim(expected_tax_id, ' '))
    AND upper(rtrim(practice_name, ' ')) = upper(rtrim(provider_name, ' '))
