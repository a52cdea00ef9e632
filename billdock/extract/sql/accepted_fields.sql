-- The records that are neither blank nor quarantined, as text.
-- uses: record_fields, extract_quarantine
SELECT * FROM record_fields ANTI JOIN extract_quarantine USING (record_id)
