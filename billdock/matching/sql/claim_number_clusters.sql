-- uses: accepted_fields
WITH RECURSIVE mentions AS (
    SELECT DISTINCT upper(claim_number) AS claim_number, nullif(injury_date, '') AS injured,
                    nullif(upper(person_number), '') AS person, nullif(upper(claimant_last_name), '') AS last_name,
                    nullif(upper(claimant_first_name), '') AS first_name, nullif(birth_date, '') AS born
    FROM accepted_fields
    WHERE claim_number <> ''
), links AS (
    SELECT a.claim_number, b.claim_number AS other FROM mentions a JOIN mentions b USING (injured, person)
    UNION
    SELECT a.claim_number, b.claim_number FROM mentions a JOIN mentions b USING (injured, last_name, first_name, born)
), reached(claim_number, other) AS (
    SELECT claim_number, claim_number FROM mentions
    UNION
    SELECT reached.claim_number, links.other FROM reached JOIN links ON links.claim_number = reached.other
)
SELECT claim_number, min(other) AS cluster_key, count(*) AS cluster_size FROM reached GROUP BY ALL
