WITH readings AS (
    SELECT date, trim(store_id, ' ') AS store_id, trim(product_id, ' ') AS product_id, category, region,
           inventory_level, units_sold, units_ordered, demand_forecast, price, discount, weather_condition,
           holiday_promotion, competitor_pricing, seasonality, batch_id, received_at
    FROM stock_feed
    WHERE date IS NOT NULL AND region IS NOT NULL
      AND trim(store_id, ' ') <> '' AND trim(product_id, ' ') <> ''
),
latest AS (
    SELECT store_id, region, product_id, inventory_level, date
    FROM (SELECT store_id, region, product_id, inventory_level, date,
                 row_number() OVER (PARTITION BY store_id, region, product_id
                                    ORDER BY date DESC, inventory_level ASC NULLS LAST) AS rn
          FROM readings)
    WHERE rn = 1
)
SELECT store_id, region, product_id, inventory_level, date FROM latest
