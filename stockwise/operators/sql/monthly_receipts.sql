WITH recent AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY product_id
                                              ORDER BY received_date DESC NULLS LAST, id DESC) AS rn
                 FROM inventory_batches WHERE product_id IS NOT NULL)
  WHERE rn <= 12)
SELECT product_id, CAST(date_trunc('month', received_date) AS DATE) AS month,
       CAST(coalesce(sum(quantity_received), 0) AS BIGINT) AS received,
       CAST(count(*) AS BIGINT) AS batches
FROM recent WHERE received_date IS NOT NULL
GROUP BY 1, 2
