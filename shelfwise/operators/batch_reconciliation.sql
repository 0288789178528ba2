WITH landed AS (SELECT batch_id, count(*) AS n FROM stock_feed GROUP BY batch_id),
delivered AS (
    SELECT batch_id, count(*) AS n FROM feed_lines
    WHERE line_no <> 1 AND regexp_replace(line, '\r$', '') <> '' GROUP BY batch_id
),
actual AS (SELECT batch_id, sum(n) AS actual_rows FROM (SELECT * FROM landed UNION ALL SELECT * FROM delivered) GROUP BY batch_id)
SELECT b.batch_id, b.file_name, b.kind, b.declared_rows, CAST(coalesce(a.actual_rows, 0) AS BIGINT) AS actual_rows,
       CAST(coalesce(a.actual_rows, 0) AS BIGINT) - b.declared_rows AS difference
FROM feed_batches b LEFT JOIN actual a USING (batch_id)
WHERE b.declared_rows IS NULL OR b.declared_rows <> coalesce(a.actual_rows, 0)
