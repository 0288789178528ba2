WITH readings AS (
    SELECT date, trim(store_id, ' ') AS store_id, trim(product_id, ' ') AS product_id, category, region,
           inventory_level, units_sold, units_ordered, demand_forecast, price, discount, weather_condition,
           holiday_promotion, competitor_pricing, seasonality, batch_id, received_at
    FROM stock_feed
    WHERE date IS NOT NULL AND region IS NOT NULL
      AND trim(store_id, ' ') <> '' AND trim(product_id, ' ') <> ''
)
SELECT store_id, region, product_id, min(date) AS first_date, max(date) AS last_date,
       count(DISTINCT date) AS n_dates, count(*) AS n_rows,
       CAST(max(date) - min(date) + 1 AS BIGINT) - count(DISTINCT date) AS missing_dates,
       count(*) - count(DISTINCT date) AS extra_rows
FROM readings GROUP BY store_id, region, product_id
