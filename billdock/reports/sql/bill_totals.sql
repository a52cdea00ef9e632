-- Lines and amounts per staged bill number.
-- uses: accepted_records
SELECT bill_number, count(*) AS n_lines,
       sum(charges_amount)::DECIMAL(19, 4) AS total_charges,
       sum(allowed_amount)::DECIMAL(19, 4) AS total_allowed
FROM accepted_records
GROUP BY ALL
