-- Each layout field of each non-blank record.
WITH pairs AS (
    SELECT record_id, record_text, unnest((SELECT list(record_layout) FROM record_layout), recursive := true)
    FROM extract_records
    WHERE trim(record_text, ' ') <> ''
)
SELECT record_id, layout_row, field_name,
       trim(substr(left(record_text, greatest(start_byte::BIGINT + field_length - 1, 0)), greatest(start_byte, 1)), ' ')
           AS parsed_value,
       attribute
FROM pairs
