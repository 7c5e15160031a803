WITH c AS (
  SELECT 'alerts' AS table_name, CAST(count(*) AS BIGINT) AS n FROM alerts
  UNION ALL SELECT 'products', count(*) FROM products
  UNION ALL SELECT 'inventory_batches', count(*) FROM inventory_batches
  UNION ALL SELECT 'purchase_orders', count(*) FROM purchase_orders
  UNION ALL SELECT 'purchase_order_items', count(*) FROM purchase_order_items
  UNION ALL SELECT 'suppliers', count(*) FROM suppliers
  UNION ALL SELECT 'users', count(*) FROM users)
SELECT table_name, n AS rows_before, CASE WHEN table_name = 'alerts' THEN 0 ELSE n END AS rows_after
FROM c
