WITH readings AS (
    SELECT date, trim(store_id, ' ') AS store_id, trim(product_id, ' ') AS product_id, category, region,
           inventory_level, units_sold, units_ordered, demand_forecast, price, discount, weather_condition,
           holiday_promotion, competitor_pricing, seasonality, batch_id, received_at
    FROM stock_feed
    WHERE date IS NOT NULL AND region IS NOT NULL
      AND trim(store_id, ' ') <> '' AND trim(product_id, ' ') <> ''
)
SELECT store_id, region, date, count(DISTINCT product_id) AS n_products, count(*) AS n_rows,
       CAST(sum(units_sold) AS BIGINT) AS units_sold, CAST(sum(units_ordered) AS BIGINT) AS units_ordered,
       CAST(sum(inventory_level) AS BIGINT) AS stock_total,
       count(DISTINCT CASE WHEN inventory_level = 0 THEN product_id END) AS stockout_products
FROM readings GROUP BY store_id, region, date
