SELECT i.*, client_name, coalesce(upper(rtrim(source_code, ' ')) = 'SRC_A', false) AS own_source,
       (SELECT count(*) FROM bills WHERE batch_id = i.id) AS n_bills,
       (SELECT coalesce(sum(total_allowed), 0) FROM bills WHERE batch_id = i.id)::DECIMAL(19, 4) AS total_allowed,
       (SELECT min(id) - 1 FROM import_batches) AS next_batch_id,
       (SELECT coalesce(min(id), 0) - 1 FROM bills WHERE id < 0) AS next_bill_id
FROM import_batches i
LEFT JOIN client_accounts a ON a.id = i.client_id
WHERE i.id < 0
