WITH readings AS (
    SELECT date, trim(store_id, ' ') AS store_id, trim(product_id, ' ') AS product_id, category, region,
           inventory_level, units_sold, units_ordered, demand_forecast, price, discount, weather_condition,
           holiday_promotion, competitor_pricing, seasonality, batch_id, received_at
    FROM stock_feed
    WHERE date IS NOT NULL AND region IS NOT NULL
      AND trim(store_id, ' ') <> '' AND trim(product_id, ' ') <> ''
),
firsts AS (SELECT store_id, region, product_id, date_trunc('month', min(date)) AS m0 FROM readings GROUP BY ALL),
months AS (SELECT store_id, region, product_id,
                  CAST(last_day(CAST(unnest(generate_series(CAST(m0 AS TIMESTAMP), TIMESTAMP '2024-12-01', INTERVAL 1 MONTH)) AS DATE)) AS DATE) AS month_end
           FROM firsts),
cand AS (SELECT m.store_id, m.region, m.product_id, m.month_end, r.inventory_level, r.date,
                row_number() OVER (PARTITION BY m.store_id, m.region, m.product_id, m.month_end
                                   ORDER BY r.date DESC, r.inventory_level ASC NULLS LAST) AS rn
         FROM months m JOIN readings r
           ON r.store_id = m.store_id AND r.region = m.region AND r.product_id = m.product_id AND r.date <= m.month_end)
SELECT store_id, region, product_id, month_end, inventory_level, date AS reading_date,
       CAST(month_end - date AS INTEGER) AS days_stale
FROM cand WHERE rn = 1
