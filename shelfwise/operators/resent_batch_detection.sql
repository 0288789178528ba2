SELECT file_name, store_id, count(*) AS n_deliveries,
       arg_min(batch_id, (received_at, batch_id)) AS first_batch_id, min(received_at) AS first_received_at,
       max(received_at) AS last_received_at
FROM feed_batches GROUP BY file_name, store_id HAVING count(*) >= 2
