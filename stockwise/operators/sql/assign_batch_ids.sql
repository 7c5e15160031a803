SELECT seq, (SELECT coalesce(max(id), 0) FROM inventory_batches) + row_number() OVER (ORDER BY seq) AS id
FROM batch_feed
