-- uses: unmatched_records
WITH waiting AS (
    SELECT upper(claim_number) AS claim_number, count(DISTINCT bill_number) AS n_bills, count(*) AS n_lines,
           sum(charges_amount)::DECIMAL(19, 4) AS total_charges
    FROM unmatched_records
    GROUP BY 1
), known AS (
    SELECT upper(rtrim(claim_no, ' ')) AS claim_key, upper(rtrim(source_code, ' ')) AS source FROM claims
)
SELECT claim_number,
       CASE
           WHEN claim_number = '' THEN 'blank'
           WHEN claim_number IN (SELECT claim_key FROM known WHERE source = 'SRC_A') THEN 'other_employer'
           WHEN claim_number IN (SELECT claim_key FROM known) THEN 'other_source'
           ELSE 'unknown'
       END AS reason,
       n_bills, n_lines, total_charges
FROM waiting
