-- Commodity dimension: active copy preferred, dense keys by ID, unknown member.
WITH ranked AS (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY commodity_id ORDER BY
               CASE WHEN active_flag = 'Y' THEN 0 ELSE 1 END, commodity_name NULLS LAST,
               commodity_group NULLS LAST, commodity_category NULLS LAST, seasonality_window NULLS LAST,
               active_flag NULLS LAST) AS rn
    FROM commodity_ref
    WHERE commodity_id IS NOT NULL
)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY commodity_id) AS BIGINT) AS commodity_key, commodity_id, commodity_name,
       CASE WHEN commodity_group IS NULL OR trim(commodity_group) = '' THEN commodity_id ELSE commodity_group END
           AS commodity_group,
       commodity_category, CASE WHEN active_flag = 'Y' THEN 1 ELSE 0 END AS is_active
FROM ranked WHERE rn = 1
UNION ALL
SELECT -1, 'UNKNOWN', 'Unknown', 'UNKNOWN', 'UNKNOWN', 1
