-- uses: accepted_records
SELECT (3 - grouping(ppo_network) - grouping(form_type) - grouping(month))::INTEGER AS level,
       ppo_network, form_type, month, count(*) AS n_lines, count(DISTINCT bill_number) AS n_bills,
       sum(charges_amount)::DECIMAL(19, 4) AS total_charges,
       sum(discount_amount)::DECIMAL(19, 4) AS total_ppo_discount,
       sum(allowed_amount)::DECIMAL(19, 4) AS total_allowed,
       (total_charges - total_allowed)::DOUBLE / nullif(total_charges, 0)::DOUBLE AS savings_rate
FROM (SELECT *, date_trunc('month', bill_date_inserted)::DATE AS month FROM accepted_records)
GROUP BY ROLLUP (ppo_network, form_type, month)
HAVING n_lines > 0
