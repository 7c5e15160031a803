SELECT o.id, o.po_number, o.supplier_id, o.order_date, o.total_amount
FROM purchase_orders o
WHERE o.supplier_id IS NULL OR NOT EXISTS (SELECT 1 FROM suppliers s WHERE s.id = o.supplier_id)
