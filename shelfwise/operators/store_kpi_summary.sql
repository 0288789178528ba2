WITH readings AS (
    SELECT date, trim(store_id, ' ') AS store_id, trim(product_id, ' ') AS product_id, category, region,
           inventory_level, units_sold, units_ordered, demand_forecast, price, discount, weather_condition,
           holiday_promotion, competitor_pricing, seasonality, batch_id, received_at
    FROM stock_feed
    WHERE date IS NOT NULL AND region IS NOT NULL
      AND trim(store_id, ' ') <> '' AND trim(product_id, ' ') <> ''
)
SELECT store_id, region, count(DISTINCT product_id) AS n_products, count(*) AS n_readings,
       CAST(round(CAST(CAST(100.0::DOUBLE * count(CASE WHEN inventory_level = 0 THEN 1 END) / count(*) AS VARCHAR) AS DECIMAL(38,18)), 2) AS DOUBLE) AS stockout_rate_percent,
       CAST(round(CAST(CAST(avg(inventory_level) AS VARCHAR) AS DECIMAL(38,18)), 2) AS DOUBLE) AS avg_inventory_level,
       CAST(sum(units_sold) AS BIGINT) AS units_sold,
       CAST(max(date) - min(date) AS INTEGER) AS days_tracked
FROM readings GROUP BY store_id, region
