WITH low AS (
  SELECT p.id AS product_id,
         p.name || ' is low on stock (' || CAST(s.stock AS VARCHAR) || ' remaining, reorder at '
           || CAST(p.reorder_level AS VARCHAR) || ')' AS message
  FROM products p
  JOIN (SELECT product_id, sum(quantity_remaining) AS stock
        FROM inventory_batches WHERE status = 'active' GROUP BY product_id) s ON s.product_id = p.id
  WHERE s.stock <= p.reorder_level)
SELECT (SELECT coalesce(max(id), 0) FROM alerts) + row_number() OVER (ORDER BY product_id) AS id,
       'LOW_STOCK' AS alert_type, product_id, CAST(NULL AS BIGINT) AS batch_id, message,
       'medium' AS severity, false AS is_read, TIMESTAMP '{now}' AS created_at
FROM low
