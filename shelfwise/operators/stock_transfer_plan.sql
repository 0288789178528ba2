WITH readings AS (
    SELECT date, trim(store_id, ' ') AS store_id, trim(product_id, ' ') AS product_id, category, region,
           inventory_level, units_sold, units_ordered, demand_forecast, price, discount, weather_condition,
           holiday_promotion, competitor_pricing, seasonality, batch_id, received_at
    FROM stock_feed
    WHERE date IS NOT NULL AND region IS NOT NULL
      AND trim(store_id, ' ') <> '' AND trim(product_id, ' ') <> ''
),
bounds AS (SELECT max(date) - 30 AS start_date, max(date) AS end_date FROM readings),
recent AS (
    SELECT r.* FROM readings r, bounds b WHERE r.date BETWEEN b.start_date AND b.end_date
),
rates AS (
    SELECT store_id, region, product_id, avg(units_sold) AS a FROM recent GROUP BY store_id, region, product_id
),
latest AS (
    SELECT store_id, region, product_id, inventory_level, date
    FROM (SELECT store_id, region, product_id, inventory_level, date,
                 row_number() OVER (PARTITION BY store_id, region, product_id
                                    ORDER BY date DESC, inventory_level ASC NULLS LAST) AS rn
          FROM readings)
    WHERE rn = 1
),
pos AS (
    SELECT l.store_id, l.region, l.product_id, l.inventory_level, CAST(round(CAST(CAST(t.a * 7 + 10 AS VARCHAR) AS DECIMAL(38,18)), 0) AS DOUBLE) AS target
    FROM latest l JOIN rates t USING (store_id, region, product_id)
),
line AS (
    SELECT region, product_id, store_id, target > inventory_level AS short, abs(target - inventory_level) AS units
    FROM pos WHERE target <> inventory_level AND (target > inventory_level OR inventory_level <= 1000000)
),
stretch AS (
    SELECT *, sum(units) OVER (PARTITION BY region, product_id, short ORDER BY units DESC, store_id
                               ROWS UNBOUNDED PRECEDING) AS upto
    FROM line
)
SELECT g.region, g.product_id, g.store_id AS from_store_id, r.store_id AS to_store_id,
       CAST(least(g.upto, r.upto) - greatest(g.upto - g.units, r.upto - r.units) AS BIGINT) AS units
FROM stretch g JOIN stretch r USING (region, product_id)
WHERE NOT g.short AND r.short AND least(g.upto, r.upto) > greatest(g.upto - g.units, r.upto - r.units)
