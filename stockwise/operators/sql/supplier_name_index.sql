SELECT name, min(id) AS supplier_id, CAST(count(*) AS BIGINT) AS suppliers
FROM suppliers WHERE name IS NOT NULL GROUP BY name
