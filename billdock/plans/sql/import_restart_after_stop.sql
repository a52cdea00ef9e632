-- uses: bill_import_end_to_end, unknown_providers, bill_ext_backfill
WITH loaded AS (
    SELECT * FROM bill_import_end_to_end WHERE outcome = 'loaded'
), sizes(table_name, n_stored, n_added) AS (
    SELECT 'import_batches', count(*), 1 - count(*) FILTER (id = -25) FROM import_batches
    UNION ALL SELECT 'provider_stage', count(*), (SELECT count(*) FROM unknown_providers) FROM provider_stage
    UNION ALL SELECT 'providers', count(*), (SELECT count(*) FROM unknown_providers) FROM providers
    UNION ALL SELECT 'bills', count(*), (SELECT count(*) FROM loaded) FROM bills
    UNION ALL SELECT 'bill_notes', count(*), (SELECT count(*) FROM loaded) FROM bill_notes
    UNION ALL SELECT 'bill_lines', count(*), (SELECT coalesce(sum(n_lines), 0) FROM loaded) FROM bill_lines
    UNION ALL
    SELECT 'bill_ext', count(*) FILTER (NOT added), count(*) FILTER (added) + (SELECT count(*) FROM loaded)
    FROM bill_ext_backfill
), phased AS (
    SELECT unnest(['before', 'stopped', 'restarted', 'repeated']) AS phase, * FROM sizes
)
SELECT phase, table_name, (n_stored + if(phase IN ('before', 'stopped'), 0, n_added))::BIGINT AS n_rows, n_rows AS n_ids
FROM phased
