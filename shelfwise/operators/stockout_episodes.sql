WITH readings AS (
    SELECT date, trim(store_id, ' ') AS store_id, trim(product_id, ' ') AS product_id, category, region,
           inventory_level, units_sold, units_ordered, demand_forecast, price, discount, weather_condition,
           holiday_promotion, competitor_pricing, seasonality, batch_id, received_at
    FROM stock_feed
    WHERE date IS NOT NULL AND region IS NOT NULL
      AND trim(store_id, ' ') <> '' AND trim(product_id, ' ') <> ''
),
d AS (SELECT store_id, region, product_id, date, min(inventory_level) = 0 AS out_
      FROM readings WHERE inventory_level IS NOT NULL GROUP BY store_id, region, product_id, date),
g AS (SELECT *, row_number() OVER (PARTITION BY store_id, region, product_id ORDER BY date)
               - row_number() OVER (PARTITION BY store_id, region, product_id, out_ ORDER BY date) AS grp
      FROM d)
SELECT store_id, region, product_id, min(date) AS start_date, max(date) AS end_date, count(*) AS n_dates,
       CAST(max(date) - min(date) + 1 AS INTEGER) AS duration_days
FROM g WHERE out_ GROUP BY store_id, region, product_id, grp
