-- The true numbers that the cardinality sketch estimates.
-- uses: layout_parse_long
SELECT layout_row, count(nullif(parsed_value, '')) AS n_filled, count(DISTINCT nullif(parsed_value, '')) AS n_distinct
FROM record_layout
LEFT JOIN layout_parse_long USING (layout_row)
GROUP BY ALL
