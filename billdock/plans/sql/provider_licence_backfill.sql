-- uses: lowest_licences
SELECT id, provider_name, tax_id, is_new, CASE WHEN is_new = 1 THEN license_number END AS license_number
FROM provider_stage
LEFT JOIN lowest_licences ON name_key = upper(rtrim(provider_name, ' ')) AND tax_key = upper(rtrim(tax_id, ' '))
