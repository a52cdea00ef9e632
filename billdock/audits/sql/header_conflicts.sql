-- uses: bill_header_extract
WITH cells AS (
    UNPIVOT (SELECT bill_number, [COLUMNS(* EXCLUDE (bill_number))::VARCHAR] AS '\0' FROM bill_header_extract)
    ON COLUMNS(* EXCLUDE (bill_number))
    INTO NAME field VALUE cell
), differing AS (
    SELECT bill_number, field, count(*) AS n_headers FROM cells GROUP BY ALL HAVING count(DISTINCT cell) > 1
)
SELECT bill_number, n_headers, string_agg(field, ',' ORDER BY field) AS differing_columns FROM differing GROUP BY ALL
