SELECT product_id, batch_id, received_date, quantity_received, recency_rank
FROM (SELECT product_id, id AS batch_id, received_date, quantity_received,
             CAST(row_number() OVER (PARTITION BY product_id
                                     ORDER BY received_date DESC NULLS LAST, id DESC) AS INTEGER) AS recency_rank
      FROM inventory_batches WHERE product_id IS NOT NULL)
WHERE recency_rank <= 12
