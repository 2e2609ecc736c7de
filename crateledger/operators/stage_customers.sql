-- Staged customers: trimmed names, normalised status, duplicate ranks, flags.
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
