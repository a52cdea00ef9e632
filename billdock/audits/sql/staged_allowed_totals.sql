-- uses: accepted_records
SELECT bill_number, sum(coalesce(round(nullif(allowed, '')::DECIMAL(30, 12), 2), 0))::DECIMAL(19, 4) AS staged_allowed
FROM accepted_records
GROUP BY ALL
