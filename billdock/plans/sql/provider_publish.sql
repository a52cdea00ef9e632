-- uses: unknown_providers, next_tax_suffix, lowest_licences
SELECT (SELECT coalesce(max(id), 0) FROM providers) + place AS id,
       left(license_number, 10) AS state_license_no,
       provider_name AS practice_name,
       address1 AS billing_address1, city AS billing_city, state AS billing_state, zip AS billing_zip,
       address1 AS contact_address1, city AS contact_city, state AS contact_state, zip AS contact_zip,
       printf('%s-%04d', u.tax_id, (coalesce(next_suffix, 0) + place_in_tax_id - 1) % 10000) AS tax_id,
       9 AS status, 0 AS same_as_contact
FROM unknown_providers u
LEFT JOIN next_tax_suffix n ON n.tax_id = u.tax_id
LEFT JOIN lowest_licences ON name_key = upper(rtrim(provider_name, ' ')) AND tax_key = upper(rtrim(u.tax_id, ' '))
