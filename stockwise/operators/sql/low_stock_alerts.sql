SELECT 'LOW_STOCK' AS alert_type, p.id AS product_id, CAST(NULL AS BIGINT) AS batch_id,
       p.name || ' is low on stock (' || CAST(s.stock AS VARCHAR) || ' remaining, reorder at '
         || CAST(p.reorder_level AS VARCHAR) || ')' AS message,
       'medium' AS severity
FROM products p
JOIN (SELECT product_id, sum(quantity_remaining) AS stock
      FROM inventory_batches WHERE status = 'active' GROUP BY product_id) s ON s.product_id = p.id
WHERE s.stock <= p.reorder_level
