-- uses: latest_line_versions
WITH resent AS (
    SELECT b.id AS claim_bill_id, sequence_no AS line_sequence_no, charges_amount, allowed_amount, discount_amount
    FROM latest_line_versions
    JOIN bills b ON b.control_number = bill_number
), merged AS (
    SELECT claim_bill_id, l.id IS NULL AS inserted,
           NOT inserted AND charges_amount IS NOT NULL AND (
               charges IS DISTINCT FROM charges_amount
               OR final_allowance IS DISTINCT FROM allowed_amount
               OR ppo_discount IS DISTINCT FROM discount_amount
               OR allowed IS DISTINCT FROM allowed_amount + discount_amount
               OR fee_schedule IS DISTINCT FROM allowed_amount + discount_amount
           ) AS updated,
           coalesce(charges_amount, charges) AS new_charges,
           coalesce(allowed_amount, final_allowance) AS new_allowance
    FROM (SELECT * FROM bill_lines SEMI JOIN resent USING (claim_bill_id)) l
    FULL JOIN resent USING (claim_bill_id, line_sequence_no)
)
SELECT id, control_number, count(*) FILTER (updated) AS n_updated, count(*) FILTER (inserted) AS n_inserted,
       sum(new_charges)::DECIMAL(19, 4) AS total_charges, sum(new_allowance)::DECIMAL(19, 4) AS total_allowed
FROM merged
JOIN bills ON id = claim_bill_id
GROUP BY id, control_number
