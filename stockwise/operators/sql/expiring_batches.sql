SELECT id, product_id, batch_number, expiry_date, quantity_remaining,
       CAST(expiry_date - DATE '{as_of}' AS INTEGER) AS days_left
FROM inventory_batches
WHERE status = 'active' AND quantity_remaining > 0
  AND expiry_date <= DATE '{as_of}' + INTERVAL 30 DAY
