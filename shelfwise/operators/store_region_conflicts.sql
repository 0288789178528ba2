SELECT trim(store_id, ' ') AS store_id, count(DISTINCT region) AS n_regions
FROM stock_feed WHERE trim(store_id, ' ') <> ''
GROUP BY trim(store_id, ' ') HAVING count(DISTINCT region) > 1
