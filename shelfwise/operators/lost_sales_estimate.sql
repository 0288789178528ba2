WITH readings AS (
    SELECT date, trim(store_id, ' ') AS store_id, trim(product_id, ' ') AS product_id, category, region,
           inventory_level, units_sold, units_ordered, demand_forecast, price, discount, weather_condition,
           holiday_promotion, competitor_pricing, seasonality, batch_id, received_at
    FROM stock_feed
    WHERE date IS NOT NULL AND region IS NOT NULL
      AND trim(store_id, ' ') <> '' AND trim(product_id, ' ') <> ''
)
SELECT store_id, region, product_id, strftime(date, '%Y-%m') AS month, count(*) AS stockout_rows,
       coalesce(sum(CASE WHEN demand_forecast IS NOT NULL AND units_sold IS NOT NULL
                         THEN greatest(demand_forecast - units_sold, 0.0) END), 0.0) AS lost_units
FROM readings WHERE inventory_level = 0 GROUP BY ALL
