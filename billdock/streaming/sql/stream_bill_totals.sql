-- uses: latest_line_versions, bill_totals
SELECT bill_number, t.n_lines AS n_records, count(*) AS n_lines, sum(charges_amount)::DECIMAL(19, 4) AS total_charges,
       sum(allowed_amount)::DECIMAL(19, 4) AS total_allowed, max(arrived_at) AS last_arrival
FROM latest_line_versions
JOIN bill_totals t USING (bill_number)
GROUP BY ALL
