-- uses: sent_headers, accepted_records, eligible_claims
WITH offers AS (
    SELECT bill_number, file_name, min(claim_id) AS claim_id
    FROM (SELECT DISTINCT * EXCLUDE (arrived_at) FROM sent_headers)
    LEFT JOIN eligible_claims ON claim_key = upper(claim_number)
    GROUP BY ALL
    HAVING count(*) = 1 AND count(claim_id) = 1
), files AS (
    SELECT file_name, min(arrived_at) AS first_arrival FROM extract_records GROUP BY ALL
), taken AS (
    SELECT offers.*
    FROM offers
    JOIN files USING (file_name)
    ANTI JOIN bills ON account_number = bill_number || '-01'
    QUALIFY row_number() OVER (PARTITION BY bill_number ORDER BY first_arrival, file_name) = 1
)
SELECT bill_number, file_name, claim_id, sum(charges_amount)::DECIMAL(19, 4) AS total_charges,
       sum(allowed_amount)::DECIMAL(19, 4) AS total_allowed, count(*) AS n_lines
FROM taken
JOIN accepted_records USING (bill_number, file_name)
GROUP BY ALL
