-- uses: accepted_records
WITH gaps AS (
    SELECT bill_number, arrived_at, sequence_no,
           arrived_at - lag(arrived_at) OVER (PARTITION BY bill_number ORDER BY arrived_at) AS gap
    FROM accepted_records
), numbered AS (
    SELECT *, count(*) FILTER (gap > INTERVAL 240 HOURS) OVER (PARTITION BY bill_number ORDER BY arrived_at) AS delivery
    FROM gaps
)
SELECT bill_number, min(arrived_at) AS first_arrival, max(arrived_at) AS last_arrival, count(*) AS n_records,
       count(DISTINCT sequence_no) AS n_sequences, max(sequence_no) AS max_sequence,
       list_sort(list(DISTINCT sequence_no)) = range(1, max_sequence + 1) AS gapless
FROM numbered
GROUP BY bill_number, delivery
