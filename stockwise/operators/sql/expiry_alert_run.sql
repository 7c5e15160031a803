WITH rows AS (
  SELECT b.product_id, b.id AS batch_id,
         'Batch ' || coalesce(b.batch_number, 'without number') || ' of '
           || coalesce(p.name, CASE WHEN b.product_id IS NOT NULL
                                    THEN 'unknown product ' || CAST(b.product_id AS VARCHAR)
                                    ELSE 'unknown product' END)
           || CASE WHEN b.expiry_date < DATE '{as_of}' THEN ' expired on ' ELSE ' expires on ' END
           || strftime(b.expiry_date, '%Y-%m-%d') AS message
  FROM inventory_batches b
  LEFT JOIN products p ON p.id = b.product_id
  WHERE b.status = 'active' AND b.quantity_remaining > 0
    AND b.expiry_date <= DATE '{as_of}' + INTERVAL 30 DAY)
SELECT (SELECT coalesce(max(id), 0) FROM alerts) + row_number() OVER (ORDER BY batch_id) AS id,
       'EXPIRY' AS alert_type, product_id, batch_id, message, 'medium' AS severity,
       false AS is_read, TIMESTAMP '{now}' AS created_at
FROM rows
