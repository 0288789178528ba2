WITH readings AS (
    SELECT date, trim(store_id, ' ') AS store_id, trim(product_id, ' ') AS product_id, category, region,
           inventory_level, units_sold, units_ordered, demand_forecast, price, discount, weather_condition,
           holiday_promotion, competitor_pricing, seasonality, batch_id, received_at
    FROM stock_feed
    WHERE date IS NOT NULL AND region IS NOT NULL
      AND trim(store_id, ' ') <> '' AND trim(product_id, ' ') <> ''
),
stats AS (
    SELECT product_id, store_id, region, count(*) AS total_days, count(CASE WHEN inventory_level = 0 THEN 1 END) AS stockout_days,
           avg(inventory_level) AS avg_inventory, CAST(max(date) - min(date) AS INTEGER) AS span
    FROM readings GROUP BY product_id, store_id, region
)
SELECT product_id, store_id, region, span AS inventory_span_days, avg_inventory AS avg_inventory_age FROM stats
