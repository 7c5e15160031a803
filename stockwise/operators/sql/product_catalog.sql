SELECT id, sku, name, description, category, subcategory, unit_price, cost_price, reorder_level,
       reorder_quantity, max_stock_level, supplier_id, barcode, created_at, updated_at
FROM products
