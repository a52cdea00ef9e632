-- uses: record_fields, extract_quarantine, accepted_records
SELECT e.file_name, min(e.arrived_at) AS first_arrival, count(*) AS n_rows,
       count(*) - count(f.record_id) AS n_blank, count(q.record_id) AS n_rejected, count(a.record_id) AS n_accepted,
       count(*) FILTER (length(f.record_text) < 2802) AS n_short,
       count(*) FILTER (length(f.record_text) > 2802) AS n_long,
       count(f.record_text) - count(DISTINCT f.record_text) AS n_repeats,
       count(DISTINCT a.bill_number) AS n_bills,
       coalesce(sum(charges_amount), 0)::DECIMAL(19, 4) AS total_charges,
       coalesce(sum(allowed_amount), 0)::DECIMAL(19, 4) AS total_allowed
FROM extract_records e
LEFT JOIN record_fields f ON f.record_id = e.record_id
LEFT JOIN extract_quarantine q ON q.record_id = e.record_id
LEFT JOIN accepted_records a ON a.record_id = e.record_id
GROUP BY e.file_name
