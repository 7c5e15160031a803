SELECT p.id AS product_id, s.stock, p.reorder_level,
       coalesce(s.stock <= p.reorder_level, false) AS is_low
FROM products p
JOIN (SELECT product_id, CAST(sum(quantity_remaining) AS BIGINT) AS stock
      FROM inventory_batches WHERE status = 'active' GROUP BY product_id) s
  ON s.product_id = p.id
