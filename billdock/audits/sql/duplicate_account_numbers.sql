SELECT account_number, count(*) AS n_bills, count(DISTINCT batch_id) AS n_batches, min(id) AS lowest_id,
       max(id) AS highest_id
FROM bills
GROUP BY ALL
HAVING n_bills > 1
