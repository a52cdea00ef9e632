-- The header that each accepted record carries, with the file it came in.
-- uses: accepted_records
SELECT file_name, arrived_at,
       bill_date_inserted, claim_number, bill_number, icd9_1, icd9_2, icd9_3, icd9_4, ppo_network,
       provider_bill_date, received_date, provider_check_date, provider_id, provider_tax_id,
       provider_last_name, provider_first_name, provider_mi, provider_address1, provider_address2,
       provider_city, provider_state, provider_zip, reviewed_state, adjustment_reason_code, drg_code,
       admit_date, service_from, service_to, bill_type_code, form_type, discharge_status, patient_account,
       claimant_last_name, claimant_first_name, injury_date, birth_date
FROM accepted_records
