-- uses: layout_parse_long
WITH judged AS (
    SELECT *,
           CASE
               WHEN attribute = 'DT' THEN parsed_value SIMILAR TO '0+' OR (
                   parsed_value SIMILAR TO '[0-9]{8}'
                   AND coalesce(year(try_strptime(parsed_value, '%Y%m%d')) >= 1753, false)
               )
               WHEN starts_with(attribute, 'N') THEN parsed_value SIMILAR TO '[0-9]+'
               WHEN starts_with(attribute, 'SN')
                   THEN parsed_value SIMILAR TO '[+-]?[0-9]*\.?[0-9]*' AND regexp_matches(parsed_value, '[0-9]')
               ELSE true
           END AS fits
    FROM layout_parse_long
    WHERE parsed_value <> ''
)
SELECT file_name, layout_row, field_name, attribute, count(*) AS n_filled, count(*) FILTER (NOT fits) AS n_invalid,
       min(record_id) FILTER (NOT fits) AS first_record_id,
       arg_min(parsed_value, record_id) FILTER (NOT fits) AS first_value
FROM judged
JOIN extract_records USING (record_id)
GROUP BY ALL
HAVING n_invalid > 0
