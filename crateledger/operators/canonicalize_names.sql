-- How each typed contract spelling maps to a canonical name.
WITH typed AS (
    SELECT 'HQ' AS kind, customer_hq AS raw_text FROM contract_rules WHERE customer_hq IS NOT NULL
    UNION ALL
    SELECT 'COMMODITY', commodity FROM contract_rules WHERE commodity IS NOT NULL
), counted AS (
    SELECT kind, raw_text, COUNT(*) AS rules FROM typed GROUP BY kind, raw_text
)
SELECT c.kind, c.raw_text, a.canonical, c.rules, CASE WHEN a.canonical IS NOT NULL THEN 1 ELSE 0 END AS mapped
FROM counted c
LEFT JOIN name_aliases a ON a.kind = c.kind AND a.alias = upper(trim(c.raw_text))
