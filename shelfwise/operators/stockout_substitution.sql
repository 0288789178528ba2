WITH readings AS (
    SELECT * REPLACE (trim(store_id, ' ') AS store_id, trim(product_id, ' ') AS product_id)
    FROM stock_feed
    WHERE date IS NOT NULL AND region IS NOT NULL
      AND trim(store_id, ' ') <> '' AND trim(product_id, ' ') <> ''
),
category AS (
    SELECT product_id, category
    FROM (SELECT product_id, category,
                 row_number() OVER (PARTITION BY product_id
                                    ORDER BY date, category NULLS FIRST, price NULLS FIRST,
                                             seasonality NULLS FIRST) AS rn
          FROM readings)
    WHERE rn = 1
),
daily AS (
    SELECT store_id, product_id, date, category.category, min(inventory_level) AS stock, sum(units_sold) AS units
    FROM (SELECT DISTINCT * EXCLUDE (batch_id, received_at, category), category AS typed FROM readings)
    JOIN category USING (product_id)
    GROUP BY ALL
),
pairs AS (
    SELECT a.product_id, b.product_id AS substitute_id, a.store_id, a.date, a.stock = 0 AS gap,
           b.units / avg(b.units) FILTER (a.stock > 0) OVER store AS index,
           avg(b.units) FILTER (a.stock > 0) OVER store AS usual
    FROM daily a JOIN daily b USING (store_id, date, category)
    WHERE a.product_id <> b.product_id AND a.stock >= 0 AND b.stock > 0 AND b.units IS NOT NULL
    WINDOW store AS (PARTITION BY a.product_id, b.product_id, a.store_id)
),
lifts AS (
    SELECT *, index - avg(index) FILTER (NOT gap) OVER (PARTITION BY product_id, substitute_id, date) AS lift
    FROM pairs WHERE usual > 0
)
SELECT product_id, substitute_id, count(*) AS n_gaps, 100 * avg(lift) AS lift_pct,
       100 * stddev_samp(lift) / sqrt(count(*)) AS std_error_pct
FROM lifts WHERE gap AND lift IS NOT NULL GROUP BY product_id, substitute_id
