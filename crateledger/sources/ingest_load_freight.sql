-- Raw loads: both money columns keep only digits and dots, then are read.
SELECT load_id, carrier_name, warehouse, ship_date,
       TRY_CAST(NULLIF(regexp_replace(shipping_charged, '[^0-9.]', '', 'g'), '') AS DECIMAL(18,4)) AS shipping_charged,
       TRY_CAST(NULLIF(regexp_replace(shipping_cost, '[^0-9.]', '', 'g'), '') AS DECIMAL(18,4)) AS shipping_cost,
       CAST(pallets AS DECIMAL(10,2)) AS pallets, batch_id, exported_at
FROM load_freight
