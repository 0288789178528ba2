SELECT * FROM (
    SELECT *, CASE WHEN date IS NULL THEN 'date'
                   WHEN store_id IS NULL OR trim(store_id, ' ') = '' THEN 'store_id'
                   WHEN region IS NULL THEN 'region'
                   WHEN product_id IS NULL OR trim(product_id, ' ') = '' THEN 'product_id' END AS reason
    FROM stock_feed
) WHERE reason IS NOT NULL
