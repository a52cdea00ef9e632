-- uses: extract_quarantine, accepted_records, unmatched_records
SELECT date_trunc('week', e.arrived_at)::DATE AS week_start, count(*) AS n_rows,
       count(*) FILTER (coalesce(trim(e.record_text, ' '), '') = '') AS n_blank,
       count(q.record_id) AS n_rejected, count(u.record_id) AS n_no_claim,
       count(*) FILTER (e.arrived_at::DATE - a.bill_date_inserted > 14) AS n_late,
       coalesce(sum(a.charges_amount), 0)::DECIMAL(19, 4) AS total_charges
FROM extract_records e
LEFT JOIN extract_quarantine q ON q.record_id = e.record_id
LEFT JOIN accepted_records a ON a.record_id = e.record_id
LEFT JOIN unmatched_records u ON u.record_id = e.record_id
GROUP BY 1
