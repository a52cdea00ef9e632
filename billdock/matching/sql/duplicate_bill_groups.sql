-- uses: stored_services
WITH RECURSIVE links AS (
    SELECT DISTINCT a.bill_id AS id, b.bill_id AS other
    FROM stored_services a
    JOIN stored_services b USING (claim_id, provider, date_of_service, cpt_code, charges)
    WHERE a.bill_id <> b.bill_id
), reached(id, other) AS (
    SELECT id, id FROM links
    UNION
    SELECT reached.id, links.other FROM reached JOIN links ON links.id = reached.other
)
SELECT reached.id, first(other ORDER BY date_inserted NULLS LAST, other) AS original_id, count(*) AS group_size,
       (reached.id <> original_id)::INTEGER AS is_duplicate
FROM reached
JOIN bills ON bills.id = other
GROUP BY reached.id
