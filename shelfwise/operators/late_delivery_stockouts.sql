WITH o AS (SELECT po_id, nullif(upper(trim(supplier_id, ' ')), '') AS supplier_id, nullif(trim(store_id, ' '), '') AS store_id,
                  nullif(trim(product_id, ' '), '') AS product_id, promised_on FROM purchase_orders),
d AS (SELECT o.po_id, o.store_id, o.product_id, g.received_on FROM o JOIN goods_receipts g USING (po_id)
      WHERE g.received_on IS NOT NULL),
s AS (SELECT trim(store_id, ' ') AS store_id, trim(product_id, ' ') AS product_id, date FROM stock_feed
      WHERE date IS NOT NULL AND region IS NOT NULL AND trim(store_id, ' ') <> '' AND trim(product_id, ' ') <> ''
      GROUP BY ALL HAVING min(inventory_level) = 0),
late AS (SELECT o.*, (SELECT min(received_on) FROM d WHERE d.store_id = o.store_id AND d.product_id = o.product_id
                                                     AND d.received_on > o.promised_on) AS next_delivery_on
         FROM o WHERE promised_on IS NOT NULL AND store_id IS NOT NULL AND product_id IS NOT NULL
           AND NOT EXISTS (SELECT 1 FROM d WHERE d.po_id = o.po_id AND d.received_on <= o.promised_on))
SELECT po_id, supplier_id, late.store_id, late.product_id, promised_on, next_delivery_on, count(*) AS stockout_dates
FROM late JOIN s ON s.store_id = late.store_id AND s.product_id = late.product_id AND s.date > promised_on
                AND (next_delivery_on IS NULL OR s.date < next_delivery_on)
GROUP BY ALL
