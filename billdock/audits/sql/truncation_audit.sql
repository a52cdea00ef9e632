-- uses: bill_header_extract, bill_detail_extract
WITH widths(field, width) AS (
    VALUES ('provider_city', 15), ('provider_zip', 5), ('provider_tax_id', 9), ('provider_address', 50),
           ('billed_code', 11)
), texts(field, text) AS (
    SELECT 'provider_city', provider_city FROM bill_header_extract
    UNION ALL SELECT 'provider_zip', provider_zip FROM bill_header_extract
    UNION ALL SELECT 'provider_tax_id', provider_tax_id FROM bill_header_extract
    UNION ALL
    SELECT 'provider_address', rtrim(provider_address1 || ' ' || provider_address2, ' ') FROM bill_header_extract
    UNION ALL SELECT 'billed_code', billed_code FROM bill_detail_extract
), compared AS (
    SELECT w.field, width, text, left(text, width) AS kept,
           min(text) OVER same_cut <> max(text) OVER same_cut AS ambiguous
    FROM widths w
    LEFT JOIN texts t ON t.field = w.field AND text <> ''
    WINDOW same_cut AS (PARTITION BY w.field, left(text, width))
)
SELECT field, width, count(text) AS n_values, count(*) FILTER (length(text) > width) AS n_cut,
       coalesce(max(length(text)), 0)::INTEGER AS max_length, count(DISTINCT kept) FILTER (ambiguous) AS n_ambiguous
FROM compared
GROUP BY field, width
