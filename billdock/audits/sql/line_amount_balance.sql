-- uses: accepted_records
WITH amounts AS (
    SELECT record_id, bill_number, charges_amount AS charges,
           CASE
               WHEN review_reductions = '' THEN 0
               WHEN review_reductions SIMILAR TO '[+-]?[0-9]*\.?[0-9]*' AND regexp_matches(review_reductions, '[0-9]')
                   THEN review_reductions::DECIMAL(19, 4)
           END AS review_reductions,
           discount_amount AS ppo_discount, allowed_amount AS allowed
    FROM accepted_records
)
SELECT *, (charges - review_reductions - ppo_discount - allowed)::DECIMAL(19, 4) AS difference
FROM amounts
WHERE difference IS DISTINCT FROM 0
