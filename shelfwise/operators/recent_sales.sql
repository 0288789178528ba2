WITH readings AS (
    SELECT date, trim(store_id, ' ') AS store_id, trim(product_id, ' ') AS product_id, category, region,
           inventory_level, units_sold, units_ordered, demand_forecast, price, discount, weather_condition,
           holiday_promotion, competitor_pricing, seasonality, batch_id, received_at
    FROM stock_feed
    WHERE date IS NOT NULL AND region IS NOT NULL
      AND trim(store_id, ' ') <> '' AND trim(product_id, ' ') <> ''
),
bounds AS (SELECT max(date) - 30 AS start_date, max(date) AS end_date FROM readings),
recent AS (
    SELECT r.* FROM readings r, bounds b WHERE r.date BETWEEN b.start_date AND b.end_date
),
rates AS (
    SELECT store_id, region, product_id, avg(units_sold) AS a FROM recent GROUP BY store_id, region, product_id
)
SELECT store_id, region, product_id, date, units_sold FROM recent
