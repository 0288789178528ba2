WITH readings AS (
    SELECT * REPLACE (trim(store_id, ' ') AS store_id, trim(product_id, ' ') AS product_id)
    FROM stock_feed
    WHERE date IS NOT NULL AND region IS NOT NULL
      AND trim(store_id, ' ') <> '' AND trim(product_id, ' ') <> ''
),
counts AS (
    SELECT store_id, product_id, date AS counted_on, min(inventory_level) AS stock
    FROM readings WHERE inventory_level IS NOT NULL
    GROUP BY store_id, product_id, date
    QUALIFY row_number() OVER (PARTITION BY store_id, product_id ORDER BY date DESC) = 1
),
accepted AS (
    SELECT trim(store_id, ' ') AS store_id, trim(product_id, ' ') AS product_id, received_on,
           sum(greatest(coalesce(units_received, 0) - coalesce(units_rejected, 0), 0)) AS units
    FROM (SELECT DISTINCT ON (po_id, receipt_no) * FROM goods_receipts) JOIN purchase_orders USING (po_id)
    WHERE received_on IS NOT NULL
    GROUP BY ALL
),
traced AS (
    SELECT c.store_id, c.product_id, received_on, counted_on, stock, units,
           sum(units) OVER (PARTITION BY c.store_id, c.product_id ORDER BY received_on DESC) AS upto
    FROM counts c JOIN accepted a ON a.store_id = c.store_id AND a.product_id = c.product_id AND received_on <= counted_on
    WHERE stock > 0
),
known AS (
    SELECT store_id, product_id, received_on, counted_on, least(units, stock - (upto - units)) AS units
    FROM traced WHERE units > 0 AND upto - units < stock
),
rest AS (
    SELECT c.store_id, c.product_id, NULL AS received_on, c.counted_on, any_value(stock) - coalesce(sum(k.units), 0) AS units
    FROM counts c LEFT JOIN known k ON k.store_id = c.store_id AND k.product_id = c.product_id
    WHERE stock > 0 GROUP BY ALL
)
SELECT store_id, product_id, received_on, counted_on, CAST(units AS BIGINT) AS units, CAST(counted_on - received_on AS INTEGER) AS age_days
FROM (FROM known UNION ALL FROM rest) WHERE units > 0
