-- Raw sales lines: rows with an order and a load, typed; the adjusted price
-- falls back to the list price when it is not a number.
SELECT sales_id, load_id, ship_to, hq_name, program_status, item_id, check_out,
       CAST(qty AS DECIMAL(18,4)) AS qty,
       COALESCE(TRY_CAST(fob_post_adj AS DECIMAL(18,6)), CAST(price AS DECIMAL(18,6))) AS fob_post_adj,
       CAST(price AS DECIMAL(18,6)) AS price,
       delivery_mode, batch_id, exported_at
FROM order_lines
WHERE sales_id IS NOT NULL AND load_id IS NOT NULL
