SELECT date, trim(store_id, ' ') AS store_id, region, trim(product_id, ' ') AS product_id, batch_id, received_at,
       CAST(CAST(received_at AS DATE) - date AS INTEGER) AS delay_days
FROM stock_feed WHERE date IS NOT NULL AND CAST(received_at AS DATE) - date > 2
