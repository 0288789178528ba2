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
),
j AS (SELECT p.category, CAST(month(r.date) AS INTEGER) AS month_of_year, r.units_sold FROM readings r LEFT JOIN products p USING (product_id)),
g AS (SELECT category, month_of_year, count(*) AS n_rows, avg(units_sold) AS avg_units_sold FROM j GROUP BY ALL),
c AS (SELECT category, avg(units_sold) AS cat_mean FROM j GROUP BY category)
SELECT g.category, g.month_of_year, g.n_rows, g.avg_units_sold,
       CASE WHEN c.cat_mean <> 0 THEN g.avg_units_sold / c.cat_mean END AS seasonal_index
FROM g JOIN c ON g.category IS NOT DISTINCT FROM c.category
