-- Contract price of each eligible line: staged lines, products and rules as
-- in their own SQL, then the HQ-commodity tier (the only tier staged rules fill).
WITH staged_lines AS (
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
),
staged_customers AS (
WITH base AS (
    SELECT customer_id, customer_hq_id AS hq_id, trim(customer_name) AS trimmed_name,
           trim(customer_hq_name) AS hq_name, upper(trim(status)) AS norm_status, customer_name AS raw_name,
           customer_hq_id, customer_hq_name, status_key, status, region, segment, sales_rep_id, active_flag
    FROM customer_master
), ranked AS (
    SELECT *, CAST(ROW_NUMBER() OVER (PARTITION BY customer_id ORDER BY
                CASE WHEN active_flag = 'Y' THEN 0 ELSE 1 END, CASE WHEN hq_id IS NOT NULL THEN 0 ELSE 1 END,
                customer_hq_id NULLS LAST, raw_name NULLS LAST, customer_hq_name NULLS LAST,
                status_key NULLS LAST, status NULLS LAST, region NULLS LAST, segment NULLS LAST,
                sales_rep_id NULLS LAST, active_flag NULLS LAST) AS INTEGER) AS dup_rank,
           COUNT(*) OVER (PARTITION BY customer_id) AS dup_count
    FROM base
)
SELECT customer_id, hq_id, trimmed_name AS customer_name, hq_name, norm_status AS status, dup_rank, dup_count,
       CASE WHEN trimmed_name IS NULL OR trimmed_name = '' THEN 1 ELSE 0 END AS f_no_name,
       CASE WHEN hq_id IS NULL THEN 1 ELSE 0 END AS f_no_hq,
       CASE WHEN norm_status IS NULL OR norm_status NOT IN ('CONTRACT', 'OPENMARKET', 'COMMIT') THEN 1 ELSE 0 END AS f_status,
       CASE WHEN active_flag IS NULL OR active_flag = 'N' THEN 1 ELSE 0 END AS f_inactive,
       CASE WHEN norm_status = 'CONTRACT' AND hq_id IS NULL THEN 1 ELSE 0 END AS f_contract_no_hq,
       CASE WHEN customer_id IS NULL OR trimmed_name IS NULL OR trimmed_name = ''
                 OR norm_status IS NULL OR norm_status NOT IN ('CONTRACT', 'OPENMARKET', 'COMMIT')
                 OR dup_count > 1 THEN 0 ELSE 1 END AS is_clean
FROM ranked
),
staged_products_base AS (
    SELECT p.item_id, p.item_description, p.unit_of_measure, p.active_flag,
           CASE WHEN m.commodity_id <> 'UNKNOWN' THEN m.commodity_id END AS commodity_id,
           CASE WHEN x.item_id IS NOT NULL THEN 1 ELSE 0 END AS non_produce,
           p.item_category, p.pack_size, p.organic_flag, p.weight_per_case, p.source_system,
           p.commodity_id AS master_commodity, x.exclude_reason
    FROM product_master p
    LEFT JOIN item_map m ON upper(trim(m.item_id)) = upper(trim(p.item_id))
    LEFT JOIN excluded_items x ON upper(trim(x.item_id)) = upper(trim(p.item_id))
),
staged_products_ranked AS (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY item_id ORDER BY
               CASE WHEN commodity_id IS NOT NULL THEN 0 ELSE 1 END, CASE WHEN active_flag = 'Y' THEN 0 ELSE 1 END,
               commodity_id NULLS LAST, item_description NULLS LAST, item_category NULLS LAST, pack_size NULLS LAST,
               unit_of_measure NULLS LAST, organic_flag NULLS LAST, active_flag NULLS LAST,
               weight_per_case NULLS LAST, source_system NULLS LAST, master_commodity NULLS LAST,
               exclude_reason NULLS LAST) AS dup_rank,
           COUNT(*) OVER (PARTITION BY item_id) AS dup_count
    FROM staged_products_base
),
staged_rules_base AS (
    SELECT c.customer_hq, c.commodity, h.canonical AS hq_id, m.canonical AS commodity_id,
           TRY_CAST(NULLIF(regexp_replace(c.contract_fob, '[^0-9.]', '', 'g'), '') AS DECIMAL(18,6)) AS contract_fob,
           c.program_status, c.batch_id
    FROM contract_rules c
    LEFT JOIN name_aliases h ON h.kind = 'HQ' AND h.alias = upper(trim(c.customer_hq))
    LEFT JOIN name_aliases m ON m.kind = 'COMMODITY' AND m.alias = upper(trim(c.commodity))
),
staged_rules_ranked AS (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY hq_id, commodity_id ORDER BY
               CASE WHEN contract_fob IS NOT NULL THEN 0 ELSE 1 END, contract_fob NULLS LAST,
               customer_hq NULLS LAST, commodity NULLS LAST, program_status NULLS LAST, batch_id NULLS LAST) AS dup_rank
    FROM staged_rules_base
),
clean_rules AS (
    SELECT hq_id, commodity_id, min(contract_fob) AS contract_fob
    FROM staged_rules_ranked
    WHERE hq_id IS NOT NULL AND commodity_id IS NOT NULL AND contract_fob IS NOT NULL AND contract_fob >= 0
      AND dup_rank = 1 AND upper(trim(program_status)) <> 'OPEN MARKET'
    GROUP BY hq_id, commodity_id
),
dim_customer AS (
    SELECT customer_id, hq_id, CAST(ROW_NUMBER() OVER (ORDER BY customer_id) AS BIGINT) AS customer_key, status AS status_code
    FROM staged_customers WHERE dup_rank = 1 AND customer_id IS NOT NULL
),
dim_commodity AS (
    SELECT commodity_id, CAST(ROW_NUMBER() OVER (ORDER BY commodity_id) AS BIGINT) AS commodity_key
    FROM (SELECT DISTINCT commodity_id FROM commodity_ref WHERE commodity_id IS NOT NULL)
),
dim_product AS (
    SELECT p.item_id, p.commodity_id AS commodity_id_source,
           CAST(ROW_NUMBER() OVER (ORDER BY p.item_id) AS BIGINT) AS product_key,
           COALESCE(c.commodity_key, -1) AS commodity_key
    FROM staged_products_ranked p LEFT JOIN dim_commodity c ON c.commodity_id = p.commodity_id
    WHERE p.dup_rank = 1
),
promoted AS (
    SELECT s.* FROM staged_lines s
    WHERE s.is_clean = 1
      AND NOT EXISTS (SELECT 1 FROM staged_products_ranked p
                      WHERE p.non_produce = 1 AND upper(trim(p.item_id)) = upper(trim(s.item_id)))
),
matched AS (
    SELECT l.*, c.hq_id, p.commodity_id_source AS commodity_id,
           COALESCE(c.customer_key, -1) AS customer_key, COALESCE(p.product_key, -1) AS product_key,
           COALESCE(p.commodity_key, -1) AS commodity_key,
           CASE WHEN r.contract_fob IS NOT NULL THEN 3 ELSE 4 END AS match_tier,
           CASE WHEN r.contract_fob IS NOT NULL THEN 'Tier3_HQCommodity' ELSE 'NoMatch' END AS match_label,
           r.contract_fob,
           CASE WHEN r.contract_fob IS NULL THEN 1 ELSE 0 END AS no_match
    FROM promoted l
    LEFT JOIN dim_customer c ON c.customer_id = l.ship_to
    LEFT JOIN dim_product p ON p.item_id = l.item_id
    LEFT JOIN clean_rules r ON r.hq_id = c.hq_id AND r.commodity_id = p.commodity_id_source
),
fact AS (
    SELECT *,
           CASE WHEN contract_fob IS NOT NULL
                THEN CAST(revenue AS DECIMAL(38,10)) - CAST(CAST(contract_fob AS DECIMAL(28,6)) * CAST(cases AS DECIMAL(10,4)) AS DECIMAL(38,10)) END AS total_variance
    FROM matched
)
SELECT sales_id, load_id, item_id, hq_id, commodity_id, match_tier, match_label, contract_fob, no_match FROM fact
