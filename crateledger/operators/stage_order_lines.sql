-- Staged sales lines: ship date, exact revenue, duplicate ranks and flags.
WITH raw AS (
    SELECT sales_id, load_id, ship_to, hq_name, program_status, item_id, check_out,
           CAST(qty AS DECIMAL(18,4)) AS qty,
           COALESCE(TRY_CAST(fob_post_adj AS DECIMAL(18,6)), CAST(price AS DECIMAL(18,6))) AS fob_post_adj,
           CAST(price AS DECIMAL(18,6)) AS price, delivery_mode, batch_id, exported_at
    FROM order_lines
    WHERE sales_id IS NOT NULL AND load_id IS NOT NULL
), base AS (
    SELECT *, CAST(try_strptime(check_out, '%m/%d/%Y %H:%M') AS DATE) AS ship_date,
           qty AS cases, fob_post_adj AS fob_price,
           CASE WHEN fob_post_adj IS NOT NULL AND qty IS NOT NULL AND qty > 0
                THEN CAST(CAST(fob_post_adj AS DECIMAL(28,6)) * CAST(qty AS DECIMAL(10,4)) AS DECIMAL(37,10)) END AS revenue
    FROM raw
), ranked AS (
    SELECT *,
           CAST(ROW_NUMBER() OVER (PARTITION BY sales_id, load_id, item_id ORDER BY
                CASE WHEN cases IS NOT NULL AND revenue IS NOT NULL AND ship_date IS NOT NULL THEN 0 ELSE 1 END,
                ship_to NULLS LAST, hq_name NULLS LAST, program_status NULLS LAST, check_out NULLS LAST,
                qty NULLS LAST, fob_post_adj NULLS LAST, price NULLS LAST, delivery_mode NULLS LAST,
                batch_id NULLS LAST, exported_at NULLS LAST) AS INTEGER) AS dup_rank,
           COUNT(*) OVER (PARTITION BY sales_id, load_id, item_id) AS dup_count
    FROM base
), flagged AS (
    SELECT *,
           CASE WHEN dup_count > 1 THEN 1 ELSE 0 END AS f_dup,
           CASE WHEN cases IS NULL OR cases <= 0 THEN 1 ELSE 0 END AS f_qty,
           CASE WHEN load_id IS NULL THEN 1 ELSE 0 END AS f_load,
           CASE WHEN ship_to IS NULL THEN 1 ELSE 0 END AS f_customer,
           CASE WHEN hq_name IS NULL THEN 1 ELSE 0 END AS f_hq,
           CASE WHEN item_id IS NULL THEN 1 ELSE 0 END AS f_item,
           CASE WHEN ship_date IS NULL THEN 1 ELSE 0 END AS f_date,
           CASE WHEN fob_price IS NULL THEN 1 ELSE 0 END AS f_price,
           CASE WHEN revenue IS NULL THEN 1 ELSE 0 END AS f_revenue,
           CASE WHEN program_status IS NULL
                  OR upper(trim(program_status)) NOT IN ('CONTRACT', 'COMMIT', 'OPEN MARKET') THEN 1 ELSE 0 END AS f_status
    FROM ranked
)
SELECT sales_id, load_id, item_id, ship_to, hq_name, program_status, ship_date, cases, fob_price, revenue,
       dup_rank, dup_count, f_dup, f_qty, f_load, f_customer, f_hq, f_item, f_date, f_price, f_revenue, f_status,
       CASE WHEN f_dup + f_qty + f_load + f_customer + f_hq + f_item + f_date + f_price + f_revenue = 0
            THEN 1 ELSE 0 END AS is_clean
FROM flagged
