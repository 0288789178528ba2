WITH readings AS (
    SELECT date, trim(store_id, ' ') AS store_id, trim(product_id, ' ') AS product_id, category, region,
           inventory_level, units_sold, units_ordered, demand_forecast, price, discount, weather_condition,
           holiday_promotion, competitor_pricing, seasonality, batch_id, received_at
    FROM stock_feed
    WHERE date IS NOT NULL AND region IS NOT NULL
      AND trim(store_id, ' ') <> '' AND trim(product_id, ' ') <> ''
),
products AS (
    SELECT product_id, category, price, seasonality
    FROM (SELECT product_id, category, price, seasonality,
                 row_number() OVER (PARTITION BY product_id
                                    ORDER BY date, category NULLS FIRST, price NULLS FIRST,
                                             seasonality NULLS FIRST) AS rn
          FROM readings)
    WHERE rn = 1
)
, m AS (
    SELECT p.category, strftime(r.date, '%Y-%m') AS month, count(*) AS n_readings,
           CAST(sum(r.units_sold) AS BIGINT) AS total_units_sold, avg(r.inventory_level) AS avg_inventory
    FROM readings r LEFT JOIN products p USING (product_id)
    GROUP BY p.category, strftime(r.date, '%Y-%m')
)
SELECT category, month, n_readings, total_units_sold, avg_inventory,
       CASE WHEN avg_inventory > 0 AND total_units_sold IS NOT NULL
            THEN CAST(round(CAST(CAST(total_units_sold / avg_inventory AS VARCHAR) AS DECIMAL(38,18)), 2) AS DOUBLE) END AS inventory_turnover_ratio
FROM m
