SELECT * FROM inventory_batches WHERE status = 'active'
