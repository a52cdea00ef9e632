-- The lowest usable licence number per provider name and tax id.
SELECT upper(rtrim(provider_name, ' ')) AS name_key, upper(rtrim(tax_id, ' ')) AS tax_key,
       min(license_number) AS license_number
FROM provider_licences
WHERE trim(license_number, ' ') <> ''
GROUP BY ALL
