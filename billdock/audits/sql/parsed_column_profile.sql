-- uses: layout_parse_long, layout_column_names
SELECT layout_row, (1 + row_number() OVER (ORDER BY layout_row))::INTEGER AS ordinal, column_name,
       count(record_id) AS n_records, count(*) FILTER (parsed_value <> '') AS n_filled,
       coalesce(max(length(parsed_value)), 0)::INTEGER AS max_length
FROM layout_column_names
LEFT JOIN layout_parse_long USING (layout_row)
GROUP BY layout_row, column_name
