WITH readings AS (
    SELECT date, trim(store_id, ' ') AS store_id, trim(product_id, ' ') AS product_id, category, region,
           inventory_level, units_sold, units_ordered, demand_forecast, price, discount, weather_condition,
           holiday_promotion, competitor_pricing, seasonality, batch_id, received_at
    FROM stock_feed
    WHERE date IS NOT NULL AND region IS NOT NULL
      AND trim(store_id, ' ') <> '' AND trim(product_id, ' ') <> ''
),
known AS (
    SELECT store_id, region, product_id,
           CAST(round(CAST(CAST(100.0::DOUBLE * count(CASE WHEN inventory_level = 0 THEN 1 END) / count(*) AS VARCHAR) AS DECIMAL(38,18)), 2) AS DOUBLE) AS rate,
           CAST(round(CAST(CAST(avg(inventory_level) AS VARCHAR) AS DECIMAL(38,18)), 2) AS DOUBLE) AS lvl
    FROM readings WHERE date <= DATE '2024-06-30' AND received_at <= TIMESTAMP '2024-06-30 23:59:59'
    GROUP BY store_id, region, product_id
),
final AS (
    SELECT store_id, region, product_id,
           CAST(round(CAST(CAST(100.0::DOUBLE * count(CASE WHEN inventory_level = 0 THEN 1 END) / count(*) AS VARCHAR) AS DECIMAL(38,18)), 2) AS DOUBLE) AS rate,
           CAST(round(CAST(CAST(avg(inventory_level) AS VARCHAR) AS DECIMAL(38,18)), 2) AS DOUBLE) AS lvl
    FROM readings WHERE date <= DATE '2024-06-30'
    GROUP BY store_id, region, product_id
)
SELECT coalesce(k.store_id, f.store_id) AS store_id, coalesce(k.region, f.region) AS region,
       coalesce(k.product_id, f.product_id) AS product_id,
       k.rate AS known_stockout_rate_percent, f.rate AS final_stockout_rate_percent,
       k.lvl AS known_avg_inventory_level, f.lvl AS final_avg_inventory_level
FROM known k FULL OUTER JOIN final f
  ON k.store_id = f.store_id AND k.region = f.region AND k.product_id = f.product_id
WHERE k.rate IS DISTINCT FROM f.rate OR k.lvl IS DISTINCT FROM f.lvl
