SELECT p.id AS product_id, p.name, p.reorder_level, s.stock
FROM products p
JOIN (SELECT product_id, CAST(sum(quantity_remaining) AS BIGINT) AS stock
      FROM inventory_batches WHERE status = 'active' GROUP BY product_id) s
  ON s.product_id = p.id
WHERE s.stock <= p.reorder_level
