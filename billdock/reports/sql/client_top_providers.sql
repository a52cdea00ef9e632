WITH costs AS (
    SELECT client_id, client_name, provider, count(*) AS n_bills, count(DISTINCT claim_id) AS n_claims,
           sum(coalesce(total_allowed, 0))::DECIMAL(19, 4) AS total_allowed
    FROM bills
    JOIN claims c ON c.id = claim_id
    JOIN client_accounts a ON a.id = client_id
    WHERE provider <> ''
    GROUP BY ALL
)
SELECT client_id,
       (row_number() OVER (PARTITION BY client_id ORDER BY total_allowed DESC, provider))::INTEGER AS position,
       client_name, provider, n_bills, n_claims, total_allowed,
       total_allowed::DOUBLE / nullif(sum(total_allowed) OVER (PARTITION BY client_id), 0)::DOUBLE AS share
FROM costs
QUALIFY position <= 10
