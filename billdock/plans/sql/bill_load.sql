-- Columns that are not named here are null.
-- uses: loadable_headers, bill_totals
SELECT * FROM bills WHERE false
UNION ALL BY NAME
SELECT claim_bill_id AS id, -25 AS batch_id, -1 AS provider_id, 0 AS is_duplicate, 'import' AS inserted_by,
       bill_number || '-01' AS account_number, bill_number AS control_number,
       claim_id, claim_number AS source_claim_number, reviewed_state,
       service_from, service_to, received_date AS client_received_date, provider_bill_date AS date_inserted,
       total_charges, total_allowed, total_allowed AS provider_check_amount,
       left(provider_tax_id, 9) AS provider, provider AS source_provider_tax_id,
       provider_last_name || ' ' || provider_first_name AS source_provider_name,
       source_provider_name AS source_practice_name,
       left(rtrim(provider_address1 || ' ' || provider_address2, ' '), 50) AS source_provider_address,
       provider_city AS source_provider_city, provider_state AS source_provider_state,
       left(provider_zip, 5) AS source_provider_zip
FROM loadable_headers
JOIN bill_totals USING (bill_number)
