WITH recent AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY product_id
                                              ORDER BY received_date DESC NULLS LAST, id DESC) AS rn
                 FROM inventory_batches WHERE product_id IS NOT NULL)
  WHERE rn <= 12),
monthly AS (
  SELECT product_id, date_trunc('month', received_date) AS month,
         coalesce(sum(quantity_received), 0) AS received
  FROM recent WHERE received_date IS NOT NULL GROUP BY 1, 2),
suggested AS (
  SELECT product_id, CAST(trunc(avg(CAST(received AS DOUBLE)) * 2) AS BIGINT) AS q
  FROM monthly GROUP BY 1)
SELECT p.id AS product_id, coalesce(s.q, 0) AS suggested_quantity
FROM products p LEFT JOIN suggested s ON s.product_id = p.id
