WITH copies AS (SELECT DISTINCT ON (po_id, receipt_no) * FROM goods_receipts),
r AS (SELECT po_id, received_on, greatest(coalesce(units_received, 0) - coalesce(units_rejected, 0), 0) AS units
      FROM copies WHERE received_on IS NOT NULL),
o AS (SELECT *, nullif(upper(trim(supplier_id, ' ')), '') AS supplier FROM purchase_orders
      WHERE units_ordered > 0 AND promised_on <= (SELECT max(received_on) FROM goods_receipts)),
p AS (SELECT o.po_id, o.supplier, o.units_ordered, o.ordered_on,
             (SELECT min(received_on) FROM r WHERE r.po_id = o.po_id) AS first_on,
             coalesce((SELECT sum(units) FROM r WHERE r.po_id = o.po_id), 0) AS units,
             coalesce((SELECT sum(units) FROM r WHERE r.po_id = o.po_id AND r.received_on <= o.promised_on), 0) AS in_time
      FROM o)
SELECT supplier AS supplier_id, count(*) AS n_orders, count(*) FILTER (first_on IS NULL) AS undelivered_orders,
       100.0 * count(*) FILTER (in_time >= units_ordered) / count(*) AS on_time_in_full_pct,
       100.0 * sum(least(units, units_ordered))::DOUBLE / sum(units_ordered)::DOUBLE AS fill_rate_pct,
       avg(first_on - ordered_on) AS avg_lead_days
FROM p GROUP BY supplier
