-- Every non-blank record, cut into its space-trimmed fields.
SELECT record_id, file_name, arrived_at, record_text,
       trim(substr(record_text, 1, 8), ' ') AS bill_date_inserted,
       trim(substr(record_text, 9, 8), ' ') AS date_of_service,
       trim(substr(record_text, 17, 17), ' ') AS cpt_code,
       trim(substr(record_text, 34, 2), ' ') AS modifier1,
       trim(substr(record_text, 36, 2), ' ') AS modifier2,
       trim(substr(record_text, 38, 4), ' ') AS place_of_service,
       trim(substr(record_text, 52, 3), ' ') AS units,
       trim(substr(record_text, 55, 12), ' ') AS charges,
       trim(substr(record_text, 67, 12), ' ') AS review_reductions,
       trim(substr(record_text, 151, 12), ' ') AS allowed,
       trim(substr(record_text, 163, 2), ' ') AS review_reduction_code,
       trim(substr(record_text, 229, 12), ' ') AS ppo_discount,
       trim(substr(record_text, 241, 30), ' ') AS claim_number,
       trim(substr(record_text, 271, 30), ' ') AS claimant_last_name,
       trim(substr(record_text, 301, 20), ' ') AS claimant_first_name,
       trim(substr(record_text, 322, 11), ' ') AS person_number,
       trim(substr(record_text, 333, 8), ' ') AS injury_date,
       trim(substr(record_text, 341, 8), ' ') AS birth_date,
       trim(substr(record_text, 360, 22), ' ') AS bill_number,
       trim(substr(record_text, 382, 6), ' ') AS icd9_1,
       trim(substr(record_text, 388, 6), ' ') AS icd9_2,
       trim(substr(record_text, 394, 6), ' ') AS icd9_3,
       trim(substr(record_text, 400, 6), ' ') AS icd9_4,
       trim(substr(record_text, 406, 10), ' ') AS ppo_network,
       trim(substr(record_text, 416, 8), ' ') AS provider_bill_date,
       trim(substr(record_text, 424, 8), ' ') AS received_date,
       trim(substr(record_text, 448, 8), ' ') AS provider_check_date,
       trim(substr(record_text, 466, 18), ' ') AS provider_id,
       trim(substr(record_text, 484, 11), ' ') AS provider_tax_id,
       trim(substr(record_text, 495, 30), ' ') AS provider_last_name,
       trim(substr(record_text, 525, 20), ' ') AS provider_first_name,
       trim(substr(record_text, 545, 1), ' ') AS provider_mi,
       trim(substr(record_text, 546, 30), ' ') AS provider_address1,
       trim(substr(record_text, 576, 30), ' ') AS provider_address2,
       trim(substr(record_text, 606, 20), ' ') AS provider_city,
       trim(substr(record_text, 626, 2), ' ') AS provider_state,
       trim(substr(record_text, 628, 10), ' ') AS provider_zip,
       trim(substr(record_text, 927, 2), ' ') AS reviewed_state,
       trim(substr(record_text, 1163, 2), ' ') AS facility_flag,
       trim(substr(record_text, 1737, 3), ' ') AS adjustment_reason_code,
       trim(substr(record_text, 1740, 3), ' ') AS drg_code,
       trim(substr(record_text, 2196, 6), ' ') AS bill_sequence_id,
       trim(substr(record_text, 2234, 8), ' ') AS admit_date,
       trim(substr(record_text, 2242, 8), ' ') AS service_from,
       trim(substr(record_text, 2250, 8), ' ') AS service_to,
       trim(substr(record_text, 2258, 3), ' ') AS bill_type_code,
       trim(substr(record_text, 2262, 2), ' ') AS discharge_status,
       trim(substr(record_text, 2315, 20), ' ') AS patient_account,
       trim(substr(record_text, 2361, 17), ' ') AS billed_code,
       trim(substr(record_text, 2520, 10), ' ') AS line_sequence_no,
       trim(substr(record_text, 2735, 4), ' ') AS revenue_code,
       trim(substr(record_text, 2779, 4), ' ') AS state_code1,
       trim(substr(record_text, 2783, 4), ' ') AS state_code2,
       trim(substr(record_text, 2787, 4), ' ') AS state_code3,
       trim(substr(record_text, 2791, 4), ' ') AS state_code4,
       trim(substr(record_text, 2795, 4), ' ') AS state_code5,
       trim(substr(record_text, 2799, 4), ' ') AS state_code6
FROM extract_records
WHERE trim(record_text, ' ') <> ''
