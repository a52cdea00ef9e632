-- uses: accepted_records
WITH uses AS (
    SELECT DISTINCT record_id, bill_number, upper(reviewed_state) AS reviewed_state,
                    charges_amount - allowed_amount AS reduction,
                    unnest([state_code1, state_code2, state_code3, state_code4, state_code5, state_code6])
                        AS reason_code
    FROM accepted_records
)
SELECT reviewed_state, reason_code, count(*) AS n_lines, count(DISTINCT bill_number) AS n_bills,
       sum(reduction)::DECIMAL(19, 4) AS total_reduction
FROM uses
WHERE reason_code <> '' AND NOT starts_with(reason_code, '00')
GROUP BY ALL
