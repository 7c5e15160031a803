SELECT f.seq, f.name, i.product_id
FROM product_feed f
LEFT JOIN (SELECT name, min(id) AS product_id FROM products GROUP BY name) i ON i.name = f.name
