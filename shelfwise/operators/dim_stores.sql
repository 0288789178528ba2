WITH readings AS (
    SELECT date, trim(store_id, ' ') AS store_id, trim(product_id, ' ') AS product_id, category, region,
           inventory_level, units_sold, units_ordered, demand_forecast, price, discount, weather_condition,
           holiday_promotion, competitor_pricing, seasonality, batch_id, received_at
    FROM stock_feed
    WHERE date IS NOT NULL AND region IS NOT NULL
      AND trim(store_id, ' ') <> '' AND trim(product_id, ' ') <> ''
)
SELECT DISTINCT store_id, region FROM readings
