SELECT o.id, o.po_number, s.name AS supplier, o.order_date, o.status, o.total_amount
FROM purchase_orders o JOIN suppliers s ON s.id = o.supplier_id
ORDER BY o.created_at DESC NULLS LAST, o.id DESC
