SELECT claim_bill_id, false AS added FROM bill_ext
UNION ALL
SELECT id, true FROM bills ANTI JOIN bill_ext ON claim_bill_id = id
