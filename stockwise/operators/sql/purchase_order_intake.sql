WITH checked AS (
  SELECT *,
         CASE WHEN items IS NULL OR len(items) < 1 OR len(items) > 10 THEN 'bad_item_count'
              WHEN len(list_filter(items, lambda x: x IS NULL OR x.product_id IS NULL
                                         OR coalesce(x.quantity < 1, true)
                                         OR coalesce(x.unit_price < 0.01, true))) > 0 THEN 'bad_item'
         END AS reject_reason
  FROM order_requests),
numbered AS (
  SELECT *, (SELECT coalesce(max(id), 0) FROM purchase_orders)
            + row_number() OVER (ORDER BY seq) AS id
  FROM checked WHERE reject_reason IS NULL)
SELECT c.seq, n.id,
       CASE WHEN n.id IS NOT NULL THEN 'PO-' || strftime(n.requested_at, '%Y%m%d-%H%M%S') || '-' || CAST(n.id AS VARCHAR) END AS po_number,
       c.supplier_id,
       CASE WHEN n.id IS NOT NULL THEN CAST(n.requested_at AS DATE) END AS order_date,
       CASE WHEN n.id IS NOT NULL THEN CAST(list_sum(list_transform(n.items, lambda x: CAST(x.quantity AS DECIMAL(38,4)) * x.unit_price)) AS DECIMAL(18,4)) END AS total_amount,
       CASE WHEN n.id IS NOT NULL THEN 'pending' END AS status,
       CASE WHEN n.id IS NOT NULL THEN 'normal' END AS priority,
       c.reject_reason
FROM checked c LEFT JOIN numbered n USING (seq)
