SELECT name, min(id) AS product_id, CAST(count(*) AS BIGINT) AS products
FROM products WHERE name IS NOT NULL GROUP BY name
