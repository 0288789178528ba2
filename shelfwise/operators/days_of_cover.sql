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
bounds AS (SELECT max(date) - 30 AS start_date, max(date) AS end_date FROM readings),
recent AS (
    SELECT r.* FROM readings r, bounds b WHERE r.date BETWEEN b.start_date AND b.end_date
),
rates AS (
    SELECT store_id, region, product_id, avg(units_sold) AS a FROM recent GROUP BY store_id, region, product_id
),
latest AS (
    SELECT store_id, region, product_id, inventory_level, date
    FROM (SELECT store_id, region, product_id, inventory_level, date,
                 row_number() OVER (PARTITION BY store_id, region, product_id
                                    ORDER BY date DESC, inventory_level ASC NULLS LAST) AS rn
          FROM readings)
    WHERE rn = 1
)
SELECT l.store_id, l.region, l.product_id, p.category, l.inventory_level, CAST(round(CAST(CAST(t.a AS VARCHAR) AS DECIMAL(38,18)), 2) AS DOUBLE) AS avg_daily_sales,
       CASE WHEN l.inventory_level IS NOT NULL AND t.a > 0 THEN CAST(round(CAST(CAST(l.inventory_level / t.a AS VARCHAR) AS DECIMAL(38,18)), 2) AS DOUBLE) END AS days_of_cover
FROM latest l JOIN rates t USING (store_id, region, product_id) LEFT JOIN products p USING (product_id)
