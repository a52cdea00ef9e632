SELECT l.id, claim_bill_id, if(b.batch_id IN (-9, -10), round(units * 0.01, 4), units)::DECIMAL(19, 4) AS units
FROM bill_lines l
LEFT JOIN bills b ON b.id = claim_bill_id
