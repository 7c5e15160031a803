WITH delivered AS (
  SELECT i.*, o.supplier_id, o.actual_delivery
  FROM purchase_order_items i JOIN purchase_orders o ON o.id = i.po_id
  WHERE o.status = 'received' AND i.quantity_received >= 1),
series AS (
  SELECT coalesce(max(try_cast(regexp_extract(batch_number, '^RCV([0-9]+)-', 1) AS DECIMAL(38,0))), 0) + 1 AS number,
         coalesce(max(id), 0) AS last_id
  FROM inventory_batches)
SELECT d.id AS item_id, last_id + row_number() OVER (ORDER BY d.id) AS id, product_id,
       'RCV' || number || '-' || d.id AS batch_number, quantity_received, quantity_received AS quantity_remaining,
       unit_price AS cost_per_unit, supplier_id,
       coalesce(actual_delivery::TIMESTAMP, TIMESTAMP '{now}') AS received_date, 'active' AS status
FROM delivered d, series
