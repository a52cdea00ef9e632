SELECT * FROM import_batches
UNION ALL
SELECT id::BIGINT, 3, NULL, 99, 'history import'
FROM (VALUES (-25), (-18)) wanted(id)
ANTI JOIN import_batches USING (id)
