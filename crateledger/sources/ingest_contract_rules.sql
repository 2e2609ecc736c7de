-- Raw contract rules: the price keeps only digits and dots, then is read.
SELECT customer_hq, commodity,
       TRY_CAST(NULLIF(regexp_replace(contract_fob, '[^0-9.]', '', 'g'), '') AS DECIMAL(18,6)) AS contract_fob,
       program_status, batch_id
FROM contract_rules
