-- The column that each layout field becomes.
WITH stripped AS (SELECT *, regexp_replace(field_name, '[ /-]', '', 'g') AS name FROM record_layout)
SELECT layout_row, field_name,
       concat(name, nullif(row_number() OVER (PARTITION BY upper(name) ORDER BY start_byte, layout_row), 1))
           AS column_name
FROM stripped
