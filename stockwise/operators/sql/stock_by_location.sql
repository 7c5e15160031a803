WITH a AS (
  SELECT product_id, quantity_remaining, cost_per_unit,
         coalesce(nullif(lower(trim(regexp_replace(location, '\s+', ' ', 'g'))), ''), 'unassigned') AS location
  FROM inventory_batches WHERE status = 'active'),
g AS (
  SELECT product_id, location, CAST(count(*) AS BIGINT) AS batches,
         CAST(sum(quantity_remaining) AS BIGINT) AS stock,
         CAST(round_even(coalesce(sum(CAST(quantity_remaining AS DECIMAL(38,4)) * cost_per_unit), 0), 2)
              AS DECIMAL(18,2)) AS value
  FROM a GROUP BY product_id, location)
SELECT g.product_id, p.name, g.location, g.batches, g.stock, g.value
FROM g LEFT JOIN products p ON p.id = g.product_id
