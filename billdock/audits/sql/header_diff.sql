-- uses: sent_headers
WITH versions AS (
    SELECT DISTINCT bill_number, file_name, bill_date_inserted, claim_number, icd9_1, icd9_2, icd9_3, icd9_4,
                    ppo_network, provider_bill_date, received_date
    FROM sent_headers
), listed AS (
    SELECT *, [UNPACK(COLUMNS(* EXCLUDE (bill_number, file_name))::VARCHAR)] AS cells FROM versions
)
SELECT a.bill_number, a.file_name AS file_a, b.file_name AS file_b,
       a.bill_date_inserted AS bill_date_inserted_a, b.bill_date_inserted AS bill_date_inserted_b,
       a.claim_number AS claim_number_a, b.claim_number AS claim_number_b,
       a.icd9_1 AS icd9_1_a, b.icd9_1 AS icd9_1_b,
       a.icd9_2 AS icd9_2_a, b.icd9_2 AS icd9_2_b,
       a.icd9_3 AS icd9_3_a, b.icd9_3 AS icd9_3_b,
       a.icd9_4 AS icd9_4_a, b.icd9_4 AS icd9_4_b,
       a.ppo_network AS ppo_network_a, b.ppo_network AS ppo_network_b,
       a.provider_bill_date AS provider_bill_date_a, b.provider_bill_date AS provider_bill_date_b,
       a.received_date AS received_date_a, b.received_date AS received_date_b
FROM listed a
JOIN listed b ON a.bill_number = b.bill_number AND a.file_name < b.file_name
WHERE list_bool_or(list_transform(list_zip(a.cells, b.cells), lambda pair: pair[1] <> pair[2]))
