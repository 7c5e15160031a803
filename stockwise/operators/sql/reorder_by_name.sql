WITH picked AS (SELECT min(id) AS product_id, name FROM products WHERE name = '{product_name}' GROUP BY name),
recent AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY product_id
                                              ORDER BY received_date DESC NULLS LAST, id DESC) AS rn
                 FROM inventory_batches WHERE product_id IN (SELECT product_id FROM picked))
  WHERE rn <= 12),
monthly AS (
  SELECT product_id, date_trunc('month', received_date) AS month,
         coalesce(sum(quantity_received), 0) AS received
  FROM recent WHERE received_date IS NOT NULL GROUP BY 1, 2),
suggested AS (
  SELECT product_id, CAST(trunc(avg(CAST(received AS DOUBLE)) * 2) AS BIGINT) AS q
  FROM monthly GROUP BY 1)
SELECT picked.product_id, picked.name, coalesce(q, 0) AS suggested_quantity
FROM picked LEFT JOIN suggested USING (product_id)
