SELECT b.id, b.product_id, b.batch_number, b.status, b.quantity_remaining, b.cost_per_unit
FROM inventory_batches b
WHERE b.product_id IS NULL OR NOT EXISTS (SELECT 1 FROM products p WHERE p.id = b.product_id)
