-- One mode per load: any delivered line wins, else any pick-up, else NULL.
SELECT load_id,
       CASE WHEN bool_or(upper(trim(delivery_mode)) = 'DLV') THEN 'DLV'
            WHEN bool_or(upper(trim(delivery_mode)) = 'PUP') THEN 'PUP' END AS mode
FROM order_lines
WHERE sales_id IS NOT NULL AND load_id IS NOT NULL
GROUP BY load_id
