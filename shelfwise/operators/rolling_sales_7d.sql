WITH readings AS (
    SELECT date, trim(store_id, ' ') AS store_id, trim(product_id, ' ') AS product_id, category, region,
           inventory_level, units_sold, units_ordered, demand_forecast, price, discount, weather_condition,
           holiday_promotion, competitor_pricing, seasonality, batch_id, received_at
    FROM stock_feed
    WHERE date IS NOT NULL AND region IS NOT NULL
      AND trim(store_id, ' ') <> '' AND trim(product_id, ' ') <> ''
),
d AS (SELECT store_id, region, product_id, date, sum(units_sold) AS s, count(*) AS n FROM readings GROUP BY ALL)
SELECT store_id, region, product_id, date,
       CAST(sum(s) OVER w AS BIGINT) AS units_7d, CAST(sum(n) OVER w AS BIGINT) AS rows_7d
FROM d
WINDOW w AS (PARTITION BY store_id, region, product_id ORDER BY date
             RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW)
