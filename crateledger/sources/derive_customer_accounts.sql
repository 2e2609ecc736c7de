-- Accounts from the sales export: distinct (ship-to, HQ, status) text.
SELECT DISTINCT ship_to AS customer_id, hq_name AS customer_hq_id, hq_name AS customer_name,
       hq_name AS customer_hq_name, program_status AS status, 'Y' AS active_flag
FROM order_lines
WHERE ship_to IS NOT NULL
