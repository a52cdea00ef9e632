-- The words of each document that lie in 13 consecutive words of a benchmark item, or in a whole shorter item.
-- uses: folded_documents
WITH docs AS (
    SELECT doc_id, regexp_extract_all(text, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words FROM folded_documents
), items AS (
    SELECT item_id::VARCHAR AS item,
        regexp_extract_all(
            translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
        ) AS words,
        least(len(words), 13) AS width
    FROM benchmark
), item_windows AS (
    SELECT item, width, unnest([array_to_string(words[i + 1:i + width], ' ') FOR i IN range(len(words) - width + 1)]) AS run
    FROM items
    WHERE len(words) > 0
), document_windows AS (
    SELECT doc_id, unnest(range(len(words) - width + 1)) AS place,
        unnest([array_to_string(words[i + 1:i + width], ' ') FOR i IN range(len(words) - width + 1)]) AS run
    FROM docs, (SELECT DISTINCT width FROM item_windows)
), hits AS (
    SELECT doc_id, count(DISTINCT word) AS n, list_sort(list(DISTINCT item)) AS found
    FROM (SELECT doc_id, item, unnest(range(place, place + width)) AS word FROM document_windows JOIN item_windows USING (run))
    GROUP BY doc_id
)
SELECT doc_id,
    len(words) AS n_words,
    coalesce(n, 0) AS n_hit,
    coalesce(len(found), 0) AS n_items,
    sha256(coalesce(array_to_string(found, ','), '')) AS items_sha256,
    n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM docs LEFT JOIN hits USING (doc_id)
