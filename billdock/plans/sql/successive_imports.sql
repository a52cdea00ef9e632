-- A bill loads in the first quarter in which it has one header with a claim.
-- uses: sent_headers, accepted_records, eligible_claims, extract_quarantine, unknown_provider_records
WITH headers AS (
    SELECT DISTINCT date_trunc('quarter', arrived_at)::DATE AS quarter_start, * EXCLUDE (file_name, arrived_at)
    FROM sent_headers
), offers AS (
    SELECT quarter_start, bill_number,
           CASE WHEN count(*) > 1 THEN 'conflict' WHEN count(claim_id) = 0 THEN 'no_claim' END AS refusal
    FROM headers
    LEFT JOIN eligible_claims ON claim_key = upper(claim_number)
    GROUP BY ALL
), outcomes AS (
    SELECT quarter_start, bill_number,
           CASE
               WHEN refusal IS NOT NULL THEN refusal
               WHEN bill_number || '-01' IN (SELECT account_number FROM bills) THEN 'already_loaded'
               WHEN quarter_start > min(quarter_start) OVER (PARTITION BY bill_number, refusal) THEN 'already_loaded'
               ELSE 'loaded'
           END AS outcome
    FROM offers
), lines AS (
    SELECT o.quarter_start, allowed_amount
    FROM accepted_records r
    JOIN outcomes o ON o.bill_number = r.bill_number AND o.quarter_start = date_trunc('quarter', r.arrived_at)
    WHERE outcome = 'loaded'
), published AS (
    SELECT DISTINCT date_trunc('quarter', arrived_at)::DATE AS quarter_start, * EXCLUDE (arrived_at)
    FROM unknown_provider_records
    QUALIFY quarter_start = min(quarter_start) OVER (
        PARTITION BY upper(rtrim(provider_name, ' ')), upper(rtrim(address1, ' ')), upper(rtrim(tax_id, ' '))
    )
), quarters AS (
    SELECT date_trunc('quarter', arrived_at)::DATE AS quarter_start, count(*) AS n_records,
           count(failed_fields) AS n_rejected
    FROM extract_records
    LEFT JOIN extract_quarantine USING (record_id)
    GROUP BY ALL
)
SELECT -24 - row_number() OVER (ORDER BY quarter_start) AS batch_id, quarter_start, n_records, n_rejected,
       (SELECT count(*) FROM published p WHERE p.quarter_start = q.quarter_start) AS n_new_providers,
       count(*) FILTER (outcome = 'conflict') AS n_conflict,
       count(*) FILTER (outcome = 'no_claim') AS n_no_claim,
       count(*) FILTER (outcome = 'already_loaded') AS n_already_loaded,
       count(*) FILTER (outcome = 'loaded') AS n_loaded,
       (SELECT count(*) FROM lines l WHERE l.quarter_start = q.quarter_start) AS n_lines,
       (SELECT coalesce(sum(allowed_amount), 0) FROM lines l WHERE l.quarter_start = q.quarter_start)::DECIMAL(19, 4)
           AS total_allowed
FROM quarters q
LEFT JOIN outcomes USING (quarter_start)
GROUP BY q.quarter_start, n_records, n_rejected
