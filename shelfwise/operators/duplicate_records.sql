SELECT date, store_id, product_id, category, region, inventory_level, units_sold, units_ordered, demand_forecast, price, discount, weather_condition, holiday_promotion, competitor_pricing, seasonality, count(*) AS n_copies, count(DISTINCT batch_id) AS n_batches
FROM stock_feed GROUP BY date, store_id, product_id, category, region, inventory_level, units_sold, units_ordered, demand_forecast, price, discount, weather_condition, holiday_promotion, competitor_pricing, seasonality HAVING count(*) >= 2
