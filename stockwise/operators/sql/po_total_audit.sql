SELECT * FROM (
  SELECT o.id, o.po_number, o.total_amount,
         CAST(coalesce(l.lines_total, 0) AS DECIMAL(18,4)) AS lines_total,
         CAST(coalesce(l.line_count, 0) AS BIGINT) AS line_count
  FROM purchase_orders o
  LEFT JOIN (SELECT po_id, sum(CAST(quantity_ordered AS DECIMAL(38,4)) * unit_price) AS lines_total,
                    count(*) AS line_count
             FROM purchase_order_items GROUP BY po_id) l ON l.po_id = o.id)
WHERE total_amount IS NULL OR total_amount <> lines_total
