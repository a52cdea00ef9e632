-- uses: accepted_records, eligible_claims, stored_services
SELECT record_id, bill_number, c.claim_id, charges_amount AS charges, count(*) AS n_stored_lines,
       min(line_id) AS first_line_id
FROM accepted_records r
JOIN eligible_claims c ON claim_key = upper(claim_number)
JOIN stored_services s
    ON s.claim_id = c.claim_id AND s.provider = left(provider_tax_id, 9) AND s.date_of_service = r.date_of_service
    AND s.cpt_code = r.billed_code AND s.charges = charges_amount AND s.control_number IS DISTINCT FROM bill_number
GROUP BY ALL
