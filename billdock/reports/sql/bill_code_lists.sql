-- uses: accepted_records
SELECT bill_number,
       coalesce(string_agg(nullif(billed_code, ''), ',' ORDER BY sequence_no, billed_code), '') AS codes,
       count(nullif(billed_code, '')) AS n_codes, count(DISTINCT nullif(billed_code, '')) AS n_distinct_codes
FROM accepted_records
GROUP BY ALL
