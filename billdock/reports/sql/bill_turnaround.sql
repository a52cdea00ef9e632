-- uses: bill_header_extract
WITH per_bill AS (
    SELECT min(received_date) AS received, min(provider_check_date) - received AS days,
           min(upper(reviewed_state)) AS reviewed_state
    FROM bill_header_extract
    GROUP BY bill_number
), per_month AS (
    SELECT reviewed_state, date_trunc('month', received)::DATE AS month, count(*) AS n_bills,
           count(*) FILTER (days IS NULL) AS n_unpaid, count(*) FILTER (days < 0) AS n_paid_early,
           list(days::INTEGER ORDER BY days) FILTER (days >= 0) AS waits
    FROM per_bill
    WHERE received IS NOT NULL
    GROUP BY ALL
)
SELECT * EXCLUDE (waits), waits[(len(waits) + 1) // 2] AS median_days, waits[(9 * len(waits) + 9) // 10] AS p90_days,
       waits[-1] AS max_days
FROM per_month
