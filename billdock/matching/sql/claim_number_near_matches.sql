-- One edit at a position leaves the texts before it and after it unchanged.
-- uses: unmatched_records, eligible_claims
WITH texts AS (
    SELECT DISTINCT upper(claim_number) AS text, NULL AS claim_id FROM unmatched_records WHERE claim_number <> ''
    UNION ALL
    SELECT claim_key, claim_id FROM eligible_claims
), gaps AS (
    SELECT text, claim_id, left(text, kept) AS head, substr(text, kept + skipped + 1) AS tail
    FROM (
        SELECT *, unnest(range(length(text) - skipped + 1)) AS kept
        FROM (SELECT *, unnest([0, 1]) AS skipped FROM texts)
    )
), pairs AS (
    SELECT DISTINCT sent.text AS claim_number, known.text AS claim_no, known.claim_id
    FROM gaps sent
    JOIN gaps known USING (head, tail)
    WHERE sent.claim_id IS NULL AND known.claim_id IS NOT NULL
)
SELECT *, count(*) OVER (PARTITION BY claim_number) AS n_suggestions FROM pairs
