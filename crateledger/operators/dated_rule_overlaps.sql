-- Every pair of usable dated rules of one scope whose periods share a day.
WITH usable AS (
    SELECT * FROM dated_rules
    WHERE contract_fob IS NOT NULL AND effective_date IS NOT NULL
      AND (expiration_date IS NULL OR expiration_date >= effective_date)
      AND contract_type <> 'Open Market' AND contract_status IN ('Active', 'Future')
)
SELECT a.rule_key AS rule_key_a, b.rule_key AS rule_key_b,
       greatest(a.effective_date, b.effective_date) AS overlap_start,
       CASE WHEN a.expiration_date IS NULL THEN b.expiration_date
            WHEN b.expiration_date IS NULL THEN a.expiration_date
            ELSE least(a.expiration_date, b.expiration_date) END AS overlap_end,
       a.contract_fob AS price_a, b.contract_fob AS price_b
FROM usable a JOIN usable b
  ON a.rule_key < b.rule_key
 AND a.customer_id IS NOT DISTINCT FROM b.customer_id
 AND a.customer_hq_id IS NOT DISTINCT FROM b.customer_hq_id
 AND a.item_id IS NOT DISTINCT FROM b.item_id
 AND a.commodity_id IS NOT DISTINCT FROM b.commodity_id
 AND greatest(a.effective_date, b.effective_date)
     <= COALESCE(CASE WHEN a.expiration_date IS NULL THEN b.expiration_date
                      WHEN b.expiration_date IS NULL THEN a.expiration_date
                      ELSE least(a.expiration_date, b.expiration_date) END, DATE '9999-12-31')
