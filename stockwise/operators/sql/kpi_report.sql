WITH active AS (SELECT * FROM inventory_batches WHERE status = 'active'),
k AS (
  SELECT CAST(round_even(coalesce(sum(CAST(quantity_remaining AS DECIMAL(38,4)) * cost_per_unit), 0), 2)
              AS DECIMAL(18,2)) AS total_value,
         (SELECT CAST(count(*) AS BIGINT) FROM products) AS product_count,
         (SELECT CAST(count(*) AS BIGINT)
            FROM products p
            JOIN (SELECT product_id, sum(quantity_remaining) AS stock FROM active GROUP BY product_id) s
              ON s.product_id = p.id
           WHERE s.stock <= p.reorder_level) AS low_stock,
         CAST(count(*) FILTER (WHERE quantity_remaining > 0
                                 AND expiry_date <= DATE '{as_of}' + INTERVAL 30 DAY) AS BIGINT) AS expiring
  FROM active)
SELECT total_value, product_count, low_stock, expiring,
       '$' || regexp_replace(format('{{:,.2f}}', total_value), '([0-9])0$', '\1') AS value_label,
       json_object('total_value', total_value, 'product_count', product_count,
                   'low_stock', low_stock, 'expiring', expiring)::VARCHAR AS report_json
FROM k
