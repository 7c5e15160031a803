WITH checked AS (
  SELECT *,
         CASE WHEN items IS NULL OR len(items) < 1 OR len(items) > 10 THEN 'bad_item_count'
              WHEN len(list_filter(items, lambda x: x IS NULL OR x.product_id IS NULL
                                         OR coalesce(x.quantity < 1, true)
                                         OR coalesce(x.unit_price < 0.01, true))) > 0 THEN 'bad_item'
         END AS reject_reason
  FROM order_requests),
numbered AS (
  SELECT seq, items, (SELECT coalesce(max(id), 0) FROM purchase_orders)
                     + row_number() OVER (ORDER BY seq) AS po_id
  FROM checked WHERE reject_reason IS NULL),
e AS (SELECT seq, po_id, unnest(items) AS item, unnest(generate_series(1, len(items))) AS position FROM numbered)
SELECT (SELECT coalesce(max(id), 0) FROM purchase_order_items)
       + row_number() OVER (ORDER BY seq, position) AS id,
       po_id, item.product_id AS product_id, item.quantity AS quantity_ordered,
       CAST(NULL AS BIGINT) AS quantity_received, item.unit_price AS unit_price,
       CAST(CAST(item.quantity AS DECIMAL(38,4)) * item.unit_price AS DECIMAL(18,4)) AS total_price
FROM e
