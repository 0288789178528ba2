SELECT trim(store_id, ' ') AS store_id, count(*) AS n_rows
FROM stock_feed
WHERE trim(store_id, ' ') <> '' AND trim(store_id, ' ') NOT IN (SELECT DISTINCT store_id FROM feed_batches)
GROUP BY trim(store_id, ' ')
