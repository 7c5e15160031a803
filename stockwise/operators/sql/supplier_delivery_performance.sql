WITH lines AS (
  SELECT po_id, sum(quantity_ordered) AS ordered, sum(quantity_received) AS received
  FROM purchase_order_items GROUP BY po_id)
SELECT s.id AS supplier_id, s.name, count(*) AS delivered_orders,
       count(*) FILTER (actual_delivery > expected_delivery) AS late_orders,
       avg(date_diff('day', order_date, actual_delivery)) AS mean_lead_days,
       s.lead_time_days AS promised_lead_days,
       coalesce(sum(ordered), 0)::BIGINT AS units_ordered, coalesce(sum(received), 0)::BIGINT AS units_received
FROM purchase_orders o JOIN suppliers s ON s.id = o.supplier_id LEFT JOIN lines ON lines.po_id = o.id
WHERE actual_delivery IS NOT NULL
GROUP BY s.id, s.name, s.lead_time_days
