SELECT CAST(count(*) AS BIGINT) AS low_stock
FROM products p
JOIN (SELECT product_id, sum(quantity_remaining) AS stock
      FROM inventory_batches WHERE status = 'active' GROUP BY product_id) s
  ON s.product_id = p.id
WHERE s.stock <= p.reorder_level
