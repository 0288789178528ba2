WITH readings AS (
    SELECT date, trim(store_id, ' ') AS store_id, trim(product_id, ' ') AS product_id, category, region,
           inventory_level, units_sold, units_ordered, demand_forecast, price, discount, weather_condition,
           holiday_promotion, competitor_pricing, seasonality, batch_id, received_at
    FROM stock_feed
    WHERE date IS NOT NULL AND region IS NOT NULL
      AND trim(store_id, ' ') <> '' AND trim(product_id, ' ') <> ''
)
SELECT product_id, strftime(date, '%Y-%m') AS month, count(*) AS n_rows,
       avg(CAST(price AS DOUBLE)) AS avg_price, avg(CAST(competitor_pricing AS DOUBLE)) AS avg_competitor_price,
       CASE WHEN avg(CAST(competitor_pricing AS DOUBLE)) <> 0
            THEN 100.0::DOUBLE * (avg(CAST(price AS DOUBLE)) / avg(CAST(competitor_pricing AS DOUBLE)) - 1) END AS price_gap_pct
FROM readings WHERE price IS NOT NULL AND competitor_pricing IS NOT NULL GROUP BY ALL
