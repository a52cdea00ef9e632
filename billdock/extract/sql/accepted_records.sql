-- The accepted records with their staged columns, and their numbers as the load reads them.
-- uses: accepted_fields
SELECT * REPLACE (
           CASE WHEN date_of_service SIMILAR TO '[0-9]{8}' AND date_of_service >= '1753'
                THEN try_strptime(date_of_service, '%Y%m%d')::DATE END AS date_of_service,
           coalesce(try_strptime(bill_date_inserted, '%Y%m%d')::DATE, DATE '1900-01-01') AS bill_date_inserted,
           coalesce(try_strptime(injury_date, '%Y%m%d')::DATE, DATE '1900-01-01') AS injury_date,
           coalesce(try_strptime(birth_date, '%Y%m%d')::DATE, DATE '1900-01-01') AS birth_date,
           try_strptime(provider_bill_date, '%Y%m%d')::DATE AS provider_bill_date,
           try_strptime(received_date, '%Y%m%d')::DATE AS received_date,
           try_strptime(provider_check_date, '%Y%m%d')::DATE AS provider_check_date,
           try_strptime(admit_date, '%Y%m%d')::DATE AS admit_date,
           try_strptime(service_from, '%Y%m%d')::DATE AS service_from,
           try_strptime(service_to, '%Y%m%d')::DATE AS service_to,
           replace(cpt_code, '-', '') AS cpt_code,
           replace(billed_code, '-', '') AS billed_code,
           replace(provider_tax_id, '-', '') AS provider_tax_id,
           nullif(modifier1, '00') AS modifier1,
           nullif(modifier2, '00') AS modifier2,
           nullif(adjustment_reason_code, '000') AS adjustment_reason_code,
           nullif(drg_code, '000') AS drg_code,
           coalesce(nullif(line_sequence_no, '')::BIGINT, 0) AS line_sequence_no
       ),
       if(upper(facility_flag) IN ('IP', 'OP'), 'UB04', 'HCFA') AS form_type,
       array_to_string(
           list_transform(
               [state_code1, state_code2, state_code3, state_code4, state_code5, state_code6],
               lambda code, slot: if(starts_with(code, '00'), '', if(slot = 1, '', ',') || code)
           ), ''
       ) AS state_code,
       coalesce(nullif(bill_sequence_id, '')::INTEGER, 0) AS sequence_no,
       coalesce(nullif(units, '')::DECIMAL(19, 4), 0) AS units_amount,
       coalesce(nullif(charges, '')::DECIMAL(19, 4), 0) AS charges_amount,
       coalesce(nullif(allowed, '')::DECIMAL(19, 4), 0) AS allowed_amount,
       coalesce(nullif(ppo_discount, '')::DECIMAL(19, 4), 0) AS discount_amount
FROM accepted_fields
