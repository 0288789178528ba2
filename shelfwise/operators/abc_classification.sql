WITH readings AS (
    SELECT date, trim(store_id, ' ') AS store_id, trim(product_id, ' ') AS product_id, category, region,
           inventory_level, units_sold, units_ordered, demand_forecast, price, discount, weather_condition,
           holiday_promotion, competitor_pricing, seasonality, batch_id, received_at
    FROM stock_feed
    WHERE date IS NOT NULL AND region IS NOT NULL
      AND trim(store_id, ' ') <> '' AND trim(product_id, ' ') <> ''
),
products AS (
    SELECT product_id, category, price, seasonality
    FROM (SELECT product_id, category, price, seasonality,
                 row_number() OVER (PARTITION BY product_id
                                    ORDER BY date, category NULLS FIRST, price NULLS FIRST,
                                             seasonality NULLS FIRST) AS rn
          FROM readings)
    WHERE rn = 1
),
rev AS (SELECT product_id,
               CAST(coalesce(sum(CASE WHEN units_sold IS NOT NULL AND price IS NOT NULL THEN units_sold * price END), 0)
                    AS DECIMAL(38,2)) AS revenue
        FROM readings GROUP BY product_id),
ranked AS (SELECT *, sum(revenue) OVER (ORDER BY revenue DESC, product_id ROWS UNBOUNDED PRECEDING) AS running,
                  row_number() OVER (ORDER BY revenue DESC, product_id) AS rk,
                  sum(revenue) OVER () AS total
           FROM rev)
SELECT r.product_id, p.category, r.revenue,
       CASE WHEN r.total <> 0 THEN CAST(r.revenue AS DOUBLE) / CAST(r.total AS DOUBLE) END AS revenue_share,
       CASE WHEN r.total <> 0 THEN CAST(r.running AS DOUBLE) / CAST(r.total AS DOUBLE) END AS cumulative_share,
       CASE WHEN r.rk = 1 OR CAST(r.running AS DOUBLE) / CAST(r.total AS DOUBLE) <= 0.8 THEN 'A'
            WHEN CAST(r.running AS DOUBLE) / CAST(r.total AS DOUBLE) <= 0.95 THEN 'B' ELSE 'C' END AS abc_class
FROM ranked r LEFT JOIN products p USING (product_id)
