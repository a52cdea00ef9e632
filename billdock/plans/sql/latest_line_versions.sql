-- The most recent accepted record of each bill number and sequence number.
-- uses: accepted_records
SELECT * FROM accepted_records
QUALIFY row_number() OVER (PARTITION BY bill_number, sequence_no ORDER BY arrived_at DESC, record_id DESC) = 1
