-- Prices are divided in whole ten-thousandths, because DuckDB divides decimals as doubles.
-- uses: accepted_records
WITH lines AS (
    SELECT NULL AS record_id, NULL AS bill_number, cpt_code AS billed_code, charges, units FROM bill_lines
    UNION ALL
    SELECT record_id, bill_number, billed_code, charges_amount, units_amount FROM accepted_records
), priced AS (
    SELECT record_id, bill_number, billed_code, (charges * 10000)::HUGEINT AS c, (units * 10000)::HUGEINT AS u,
           (((20000 * c + u) // (2 * u))::DECIMAL(30, 0) * 0.0001)::DECIMAL(19, 4) AS unit_price
    FROM lines
    WHERE charges > 0 AND units > 0 AND billed_code <> ''
), history AS (
    SELECT billed_code, count(*) AS n_history,
           list(unit_price ORDER BY unit_price)[(n_history + 1) // 2] AS median_price
    FROM priced
    WHERE record_id IS NULL
    GROUP BY billed_code
)
SELECT record_id, bill_number, billed_code, unit_price, median_price, n_history
FROM priced
JOIN history USING (billed_code)
WHERE record_id IS NOT NULL AND n_history >= 20 AND unit_price > 5 * median_price
