SELECT CAST(count(*) AS BIGINT) AS product_count FROM products
