WITH k AS (
    SELECT nullif(trim(product_id, ' '), '') AS product_id, nullif(trim(store_id, ' '), '') AS store_id, region, date
    FROM stock_feed
)
SELECT 'products' AS key_name, product_id, CAST(NULL AS VARCHAR) AS store_id, CAST(NULL AS VARCHAR) AS region,
       CAST(NULL AS DATE) AS date, count(*) AS n_rows
FROM k GROUP BY product_id HAVING count(*) > 1 OR product_id IS NULL
UNION ALL
SELECT 'weather', NULL, store_id, region, date, count(*)
FROM k GROUP BY store_id, region, date
HAVING count(*) > 1 OR store_id IS NULL OR region IS NULL OR date IS NULL
