-- uses: record_fields
SELECT bill_number, count(*) AS n_records, count(DISTINCT bill_sequence_id) AS n_sequences
FROM record_fields
GROUP BY ALL
