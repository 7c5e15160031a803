SELECT e.product_id, p.name, e.expiring_batches, e.expiring_units, e.earliest_expiry
FROM (SELECT product_id, CAST(count(*) AS BIGINT) AS expiring_batches,
             CAST(sum(quantity_remaining) AS BIGINT) AS expiring_units,
             min(expiry_date) AS earliest_expiry
      FROM inventory_batches
      WHERE status = 'active' AND quantity_remaining > 0
        AND expiry_date <= DATE '{as_of}' + INTERVAL 30 DAY
      GROUP BY product_id) e
LEFT JOIN products p ON p.id = e.product_id
