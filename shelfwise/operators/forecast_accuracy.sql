WITH readings AS (
    SELECT date, trim(store_id, ' ') AS store_id, trim(product_id, ' ') AS product_id, category, region,
           inventory_level, units_sold, units_ordered, demand_forecast, price, discount, weather_condition,
           holiday_promotion, competitor_pricing, seasonality, batch_id, received_at
    FROM stock_feed
    WHERE date IS NOT NULL AND region IS NOT NULL
      AND trim(store_id, ' ') <> '' AND trim(product_id, ' ') <> ''
)
SELECT store_id, region, product_id, strftime(date, '%Y-%m') AS month, count(*) AS n_rows,
       avg(abs(demand_forecast - units_sold)) AS mae, avg(demand_forecast - units_sold) AS bias,
       CASE WHEN sum(units_sold) <> 0 THEN sum(abs(demand_forecast - units_sold)) / sum(units_sold) END AS wape
FROM readings WHERE demand_forecast IS NOT NULL AND units_sold IS NOT NULL
GROUP BY ALL
