SELECT s.id AS supplier_id, s.name,
       CAST(coalesce(o.orders, 0) AS BIGINT) AS orders,
       CAST(coalesce(o.open_orders, 0) AS BIGINT) AS open_orders,
       CAST(coalesce(o.received_orders, 0) AS BIGINT) AS received_orders,
       CAST(coalesce(o.ordered_amount, 0) AS DECIMAL(18,4)) AS ordered_amount,
       o.last_order_date
FROM suppliers s
LEFT JOIN (
  SELECT supplier_id, count(*) AS orders,
         count(*) FILTER (WHERE status IN ('pending', 'approved', 'shipped')) AS open_orders,
         count(*) FILTER (WHERE status = 'received') AS received_orders,
         sum(total_amount) AS ordered_amount, max(order_date) AS last_order_date
  FROM purchase_orders GROUP BY supplier_id) o ON o.supplier_id = s.id
