WITH stock AS (
  SELECT product_id, sum(quantity_remaining) AS stock FROM inventory_batches WHERE status = 'active' GROUP BY product_id),
recent AS (
  SELECT product_id, received_date, quantity_received FROM inventory_batches WHERE product_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY received_date DESC NULLS LAST, id DESC) <= 12),
monthly AS (
  SELECT product_id, date_trunc('month', received_date) AS month, coalesce(sum(quantity_received), 0) AS received
  FROM recent WHERE received_date IS NOT NULL GROUP BY ALL),
need AS (SELECT product_id, trunc(avg(received) * 2)::BIGINT AS suggested FROM monthly GROUP BY ALL),
lines AS (
  SELECT p.id AS product_id, p.supplier_id, coalesce(suggested, 0) AS quantity, p.cost_price AS unit_price,
         CASE WHEN p.supplier_id IS NULL OR p.supplier_id NOT IN (SELECT id FROM suppliers) THEN 'unknown_supplier'
              WHEN coalesce(suggested, 0) < 1 THEN 'nothing_suggested'
              WHEN coalesce(p.cost_price, 0) < 0.01 THEN 'no_price' END AS reject_reason
  FROM products p JOIN stock ON stock.product_id = p.id LEFT JOIN need ON need.product_id = p.id
  WHERE stock.stock <= p.reorder_level),
placed AS (
  SELECT product_id, supplier_id, (row_number() OVER (PARTITION BY supplier_id ORDER BY product_id) - 1) // 10 AS batch
  FROM lines WHERE reject_reason IS NULL),
numbered AS (
  SELECT product_id, dense_rank() OVER (ORDER BY supplier_id, batch)
         + (SELECT coalesce(max(id), 0) FROM purchase_orders) AS po_id
  FROM placed)
SELECT product_id, supplier_id, quantity, unit_price,
       CASE WHEN reject_reason IS NULL THEN (quantity * unit_price)::DECIMAL(18,4) END AS total_price, po_id, reject_reason
FROM lines LEFT JOIN numbered USING (product_id)
