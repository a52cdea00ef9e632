SELECT client_id, claim_no, bills.*
FROM bills
JOIN claims ON claims.id = claim_id
WHERE batch_id = -18
ORDER BY bills.id
LIMIT 1000
