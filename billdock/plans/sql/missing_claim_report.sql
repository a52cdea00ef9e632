-- uses: unmatched_records
SELECT DISTINCT NULL::BIGINT AS claim_id, claimant_first_name, claimant_last_name, injury_date
FROM unmatched_records
