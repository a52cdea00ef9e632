WITH RECURSIVE keyed AS (
    SELECT id, nullif(upper(trim(split_part(tax_id, '-', 1), ' ')), '') AS stem,
           nullif(upper(trim(practice_name, ' ')), '') AS name,
           nullif(upper(trim(billing_address1, ' ')), '') AS address
    FROM providers
), links AS (
    SELECT a.id, b.id AS other FROM keyed a JOIN keyed b USING (stem)
    UNION
    SELECT a.id, b.id FROM keyed a JOIN keyed b USING (name, address)
), reached(id, other) AS (
    SELECT id, id FROM keyed
    UNION
    SELECT reached.id, links.other FROM reached JOIN links ON links.id = reached.other
)
SELECT reached.id, min(other) AS cluster_id, count(*) AS cluster_size, count(DISTINCT stem) AS n_tax_ids
FROM reached
JOIN keyed ON keyed.id = other
GROUP BY reached.id
