SELECT id, provider_name, tax_id, tax_suffix, is_new, coalesce(trim(tax_id, ' '), '') = '' AS no_tax_id,
       tax_suffix IS NULL AS no_suffix
FROM provider_stage
WHERE no_tax_id OR no_suffix
