-- The distinct headers.
-- uses: sent_headers
SELECT DISTINCT * EXCLUDE (file_name, arrived_at) FROM sent_headers
