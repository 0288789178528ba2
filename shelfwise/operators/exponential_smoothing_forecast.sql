WITH RECURSIVE readings AS (
    SELECT date, trim(store_id, ' ') AS store_id, trim(product_id, ' ') AS product_id, category, region,
           inventory_level, units_sold, units_ordered, demand_forecast, price, discount, weather_condition,
           holiday_promotion, competitor_pricing, seasonality, batch_id, received_at
    FROM stock_feed
    WHERE date IS NOT NULL AND region IS NOT NULL
      AND trim(store_id, ' ') <> '' AND trim(product_id, ' ') <> ''
),
d AS (SELECT store_id, region, product_id, date, sum(units_sold) AS u,
             row_number() OVER (PARTITION BY store_id, region, product_id ORDER BY date) AS t
      FROM readings GROUP BY store_id, region, product_id, date HAVING sum(units_sold) IS NOT NULL),
s AS (SELECT store_id, region, product_id, t, date, CAST(u AS DOUBLE) AS lvl FROM d WHERE t = 1
      UNION ALL
      SELECT d.store_id, d.region, d.product_id, d.t, d.date, 0.3 * d.u + 0.7 * s.lvl
      FROM s JOIN d ON d.store_id = s.store_id AND d.region = s.region AND d.product_id = s.product_id AND d.t = s.t + 1)
SELECT store_id, region, product_id, max(t) AS n_points, max(date) AS last_date, arg_max(lvl, t) AS forecast
FROM s GROUP BY store_id, region, product_id
