WITH v AS (
    SELECT 'store_id' AS column_name, store_id AS raw FROM stock_feed WHERE store_id IS NOT NULL
    UNION ALL SELECT 'product_id', product_id FROM stock_feed WHERE product_id IS NOT NULL
    UNION ALL SELECT 'region', region FROM stock_feed WHERE region IS NOT NULL
    UNION ALL SELECT 'category', category FROM stock_feed WHERE category IS NOT NULL
)
SELECT column_name, lower(regexp_replace(nfc_normalize(raw), '^\s+|\s+$', '', 'g')) AS normalized_value,
       count(DISTINCT raw) AS n_variants, count(*) AS n_rows
FROM v GROUP BY ALL HAVING count(DISTINCT raw) >= 2
