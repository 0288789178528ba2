WITH readings AS (
    SELECT date, trim(store_id, ' ') AS store_id, trim(product_id, ' ') AS product_id, category, region,
           inventory_level, units_sold, units_ordered, demand_forecast, price, discount, weather_condition,
           holiday_promotion, competitor_pricing, seasonality, batch_id, received_at
    FROM stock_feed
    WHERE date IS NOT NULL AND region IS NOT NULL
      AND trim(store_id, ' ') <> '' AND trim(product_id, ' ') <> ''
),
d AS (SELECT product_id, date, min(price) AS price FROM readings WHERE price IS NOT NULL GROUP BY product_id, date),
c AS (SELECT *, CASE WHEN lag(price) OVER (PARTITION BY product_id ORDER BY date) = price THEN 0 ELSE 1 END AS new_
      FROM d),
v AS (SELECT *, sum(new_) OVER (PARTITION BY product_id ORDER BY date ROWS UNBOUNDED PRECEDING) AS ver FROM c),
g AS (SELECT product_id, ver, min(price) AS price, min(date) AS valid_from, max(date) AS valid_to FROM v GROUP BY product_id, ver)
SELECT product_id, price, valid_from, valid_to, ver = max(ver) OVER (PARTITION BY product_id) AS is_current FROM g
