WITH records AS (
    SELECT * EXCLUDE (batch_id, received_at), min(received_at) AS arrived FROM stock_feed GROUP BY ALL
),
posted AS (
    SELECT trim(store_id, ' ') AS store_id, region, date_trunc('month', date) AS sold, units_sold, price,
           (SELECT min(m) FROM range(date_trunc('month', date), TIMESTAMP '2100-01-01', INTERVAL 1 MONTH) t(m)
            WHERE arrived < m + INTERVAL 1 MONTH + INTERVAL 5 DAY) AS posting
    FROM records
    WHERE date IS NOT NULL AND region IS NOT NULL
      AND trim(store_id, ' ') <> '' AND trim(product_id, ' ') <> ''
)
SELECT store_id, region, strftime(sold, '%Y-%m') AS sales_month, strftime(posting, '%Y-%m') AS posting_month,
       count(*) AS n_records, CAST(coalesce(sum(units_sold), 0) AS BIGINT) AS units_sold,
       CAST(coalesce(sum(units_sold * price), 0) AS DECIMAL(38, 2)) AS revenue
FROM posted GROUP BY ALL
