-- The lowest claim id of each claim number of the extract's source and employer.
SELECT upper(rtrim(claim_no, ' ')) AS claim_key, min(id) AS claim_id
FROM claims
WHERE upper(rtrim(source_code, ' ')) = 'SRC_A' AND employer_id = 712 AND claim_no IS NOT NULL
GROUP BY ALL
