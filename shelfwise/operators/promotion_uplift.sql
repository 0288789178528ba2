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
s AS (SELECT r.region, p.category, coalesce(r.holiday_promotion, false) AS promo, r.units_sold
      FROM readings r LEFT JOIN products p USING (product_id)),
g AS (SELECT region, category, count(CASE WHEN promo THEN 1 END) AS promo_rows, count(CASE WHEN NOT promo THEN 1 END) AS regular_rows,
             avg(CASE WHEN promo THEN units_sold END) AS avg_promo,
             avg(CASE WHEN NOT promo THEN units_sold END) AS avg_regular
      FROM s GROUP BY region, category)
SELECT region, category, promo_rows, regular_rows, avg_promo, avg_regular,
       CASE WHEN avg_regular <> 0 THEN 100.0::DOUBLE * (avg_promo / avg_regular - 1) END AS uplift_pct
FROM g
