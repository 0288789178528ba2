WITH f AS (
    SELECT trim(product_id, ' ') AS product_id, category, price, seasonality
    FROM stock_feed WHERE trim(product_id, ' ') <> ''
),
n AS (SELECT product_id, count(*) AS n_rows FROM f GROUP BY product_id),
v AS (SELECT product_id, count(*) AS n_variants FROM (SELECT DISTINCT * FROM f) GROUP BY product_id)
SELECT n.product_id, n.n_rows, v.n_variants FROM n JOIN v USING (product_id) WHERE n.n_rows > 1
