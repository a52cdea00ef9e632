-- The lines that a bill load adds, without their ids, which may come in any order.
-- uses: loadable_headers, accepted_records
SELECT * EXCLUDE (id) FROM bill_lines WHERE false
UNION ALL BY NAME
SELECT claim_bill_id, h.icd9_1, bill_number || bill_sequence_id AS control_number, sequence_no AS line_sequence_no,
       date_of_service, left(r.billed_code, 11) AS billed_code, r.billed_code AS cpt_code, modifier1, modifier2,
       review_reduction_code AS eob, units_amount AS units, charges_amount AS charges,
       allowed_amount AS final_allowance, discount_amount AS ppo_discount,
       (allowed_amount + discount_amount)::DECIMAL(19, 4) AS allowed,
       (allowed_amount + discount_amount)::DECIMAL(19, 4) AS fee_schedule
FROM loadable_headers h
JOIN accepted_records r USING (bill_number)
