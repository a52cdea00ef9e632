-- One staged line per accepted record.
-- uses: accepted_records
SELECT record_id, date_of_service, cpt_code, modifier1, modifier2, place_of_service, units, charges,
       review_reductions, allowed, ppo_discount, billed_code, revenue_code, bill_number, claim_number,
       line_sequence_no, bill_sequence_id, review_reduction_code, state_code
FROM accepted_records
