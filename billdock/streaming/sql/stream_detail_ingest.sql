-- uses: bill_detail_extract
SELECT d.*, file_name, arrived_at FROM bill_detail_extract d JOIN extract_records USING (record_id)
