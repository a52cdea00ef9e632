-- Records with a field that the load cannot convert.
-- uses: record_fields
WITH checked AS (
    UNPIVOT record_fields
    ON bill_date_inserted, injury_date, birth_date, provider_bill_date, received_date, provider_check_date,
       admit_date, service_from, service_to, line_sequence_no, bill_sequence_id, units, charges, allowed,
       ppo_discount, bill_number
    INTO NAME field VALUE text
), judged AS (
    SELECT record_id, file_name, field,
           text SIMILAR TO '[0-9]{8}' AND coalesce(year(try_strptime(text, '%Y%m%d')) >= 1753, false) AS is_day,
           CASE
               WHEN field = 'bill_number' THEN text <> ''
               WHEN text = '' THEN true
               WHEN field IN ('bill_date_inserted', 'injury_date', 'birth_date') THEN is_day
               WHEN field IN ('line_sequence_no', 'bill_sequence_id') THEN text SIMILAR TO '[+-]?[0-9]+'
               WHEN field IN ('units', 'charges', 'allowed', 'ppo_discount')
                   THEN text SIMILAR TO '[+-]?[0-9]*\.?[0-9]*' AND regexp_matches(text, '[0-9]')
               ELSE is_day OR text SIMILAR TO '0+'
           END AS passes
    FROM checked
)
SELECT record_id, file_name, string_agg(field, ',' ORDER BY field) AS failed_fields
FROM judged
WHERE NOT passes
GROUP BY ALL
