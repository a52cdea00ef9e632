-- The true counts that the sketch of dominant values estimates, empty values included.
-- uses: record_fields
SELECT field, field_value, count(*) AS n_records
FROM (
    UNPIVOT (
        SELECT replace(upper(provider_tax_id), '-', '') AS provider_tax_id, upper(claim_number) AS claim_number,
               replace(upper(billed_code), '-', '') AS billed_code
        FROM record_fields
    ) ON COLUMNS(*) INTO NAME field VALUE field_value
)
GROUP BY ALL
