-- uses: unmatched_records
WITH exported AS (SELECT regexp_replace(record_text, '[\r\n\x{feff}]', ' ', 'g') AS line FROM unmatched_records)
SELECT sha256(line) AS record_sha256,
       trim(substr(line, 360, 22), ' ') AS bill_number,
       trim(substr(line, 241, 30), ' ') AS claim_number,
       count(*) AS n_copies
FROM exported
GROUP BY ALL
