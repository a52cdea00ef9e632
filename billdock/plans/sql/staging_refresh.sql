-- uses: extract_quarantine, bill_detail_extract, bill_header_extract
SELECT 'raw' AS stage, count(*) AS n_rows FROM extract_records
UNION ALL SELECT 'blank', count(*) FROM extract_records WHERE coalesce(trim(record_text, ' '), '') = ''
UNION ALL SELECT 'rejected', count(*) FROM extract_quarantine
UNION ALL SELECT 'detail_view', count(*) FROM bill_detail_extract
UNION ALL SELECT 'detail_table', count(*) FROM bill_detail_extract
UNION ALL SELECT 'header_view', count(*) FROM bill_header_extract
UNION ALL SELECT 'header_table', count(*) FROM bill_header_extract
