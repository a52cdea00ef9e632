-- The notes that a bill load adds, without the time of the run.
-- uses: loadable_headers
SELECT claim_bill_id AS id, claim_bill_id, 1 AS is_locked,
       printf(e'BillType: %s\r\nPPO Network: %s', bill_type_code, ppo_network) AS notes,
       'dbo' AS author, bill_number
FROM loadable_headers
