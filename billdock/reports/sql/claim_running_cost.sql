SELECT claim_id, date_trunc('month', date_inserted)::DATE AS month, client_id, count(*) AS n_bills,
       sum(coalesce(total_allowed, 0))::DECIMAL(19, 4) AS month_allowed,
       (sum(month_allowed) OVER (PARTITION BY claim_id ORDER BY month))::DECIMAL(19, 4) AS running_allowed
FROM bills
JOIN claims c ON c.id = claim_id
WHERE date_inserted IS NOT NULL
GROUP BY claim_id, month, client_id
