WITH active AS (SELECT * FROM inventory_batches WHERE status = 'active'),
value AS (
  SELECT CAST(coalesce(sum(CAST(quantity_remaining AS DECIMAL(38,4)) * cost_per_unit), 0) AS DOUBLE) AS total_value,
         CAST(count(*) FILTER (WHERE quantity_remaining > 0
                                 AND expiry_date <= DATE '{as_of}' + INTERVAL 30 DAY) AS BIGINT) AS expiring
  FROM active),
low AS (
  SELECT CAST(count(*) AS BIGINT) AS low_stock
  FROM products p
  JOIN (SELECT product_id, sum(quantity_remaining) AS stock FROM active GROUP BY product_id) s
    ON s.product_id = p.id
  WHERE s.stock <= p.reorder_level)
SELECT value.total_value, (SELECT CAST(count(*) AS BIGINT) FROM products) AS product_count,
       low.low_stock, value.expiring
FROM value, low
