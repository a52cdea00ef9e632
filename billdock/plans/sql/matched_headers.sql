-- The headers with their new bill id and their claim.
-- uses: bill_header_extract, eligible_claims
SELECT h.*,
       (SELECT least(min(id), 0) FROM bills)
           - row_number() OVER (ORDER BY
               bill_number, bill_date_inserted, claim_number, icd9_1, icd9_2, icd9_3, icd9_4, ppo_network,
               provider_bill_date NULLS FIRST, received_date NULLS FIRST, provider_check_date NULLS FIRST,
               provider_id, provider_tax_id, provider_last_name, provider_first_name, provider_mi,
               provider_address1, provider_address2, provider_city, provider_state, provider_zip, reviewed_state,
               adjustment_reason_code NULLS FIRST, drg_code NULLS FIRST, admit_date NULLS FIRST,
               service_from NULLS FIRST, service_to NULLS FIRST, bill_type_code, form_type, discharge_status,
               patient_account, claimant_last_name, claimant_first_name, injury_date, birth_date
           ) AS claim_bill_id,
       claim_id
FROM bill_header_extract h
LEFT JOIN eligible_claims ON claim_key = upper(claim_number)
