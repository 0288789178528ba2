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
j AS (SELECT r.region, p.category, r.units_sold, r.inventory_level FROM readings r LEFT JOIN products p USING (product_id))
SELECT CASE grouping(region, category) WHEN 0 THEN 'region_category' WHEN 1 THEN 'region'
                                       WHEN 2 THEN 'category' ELSE 'all' END AS level,
       region, category, count(*) AS n_readings, CAST(sum(units_sold) AS BIGINT) AS units_sold,
       CAST(sum(inventory_level) AS BIGINT) AS stock_sum, count(CASE WHEN inventory_level = 0 THEN 1 END) AS stockout_readings
FROM j GROUP BY CUBE (region, category)
