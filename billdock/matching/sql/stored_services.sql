-- The stored lines that name a service completely.
SELECT l.id AS line_id, b.id AS bill_id, b.control_number, claim_id, provider, date_of_service, cpt_code, charges
FROM bill_lines l
JOIN bills b ON b.id = l.claim_bill_id
WHERE claim_id IS NOT NULL AND provider <> '' AND date_of_service IS NOT NULL AND cpt_code <> '' AND charges > 0
