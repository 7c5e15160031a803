SELECT CAST(count(*) AS BIGINT) AS expiring
FROM inventory_batches
WHERE status = 'active' AND quantity_remaining > 0
  AND expiry_date <= DATE '{as_of}' + INTERVAL 30 DAY
