-- Items from the sales export: distinct (item, commodity, product) text.
SELECT DISTINCT item_id, commodity_name, product_name AS item_description, 'Y' AS active_flag
FROM order_lines
WHERE item_id IS NOT NULL
