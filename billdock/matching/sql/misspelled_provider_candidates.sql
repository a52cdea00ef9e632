-- DuckDB's `levenshtein` counts bytes, so the characters of each pair are first renamed to single bytes.
-- uses: unknown_providers
WITH pairs AS (
    SELECT DISTINCT u.tax_id, u.provider_name, s.id AS stage_id, s.provider_name AS stage_name,
                    upper(trim(u.provider_name, ' ')) AS a, upper(trim(s.provider_name, ' ')) AS b
    FROM unknown_providers u
    JOIN provider_stage s ON upper(rtrim(s.tax_id, ' ')) = upper(rtrim(u.tax_id, ' '))
    WHERE u.tax_id <> ''
), spelled AS (
    SELECT *, array_to_string(list_distinct(string_split(a || b, '')), '') AS letters,
           array_to_string(list_transform(range(1, 128), lambda code: chr(code::INTEGER)), '') AS bytes
    FROM pairs
)
SELECT tax_id, provider_name, stage_id, stage_name,
       levenshtein(translate(a, letters, bytes), translate(b, letters, bytes))::INTEGER AS distance
FROM spelled
WHERE distance IN (1, 2)
