WITH recent AS (
  SELECT product_id, received_date, quantity_received FROM inventory_batches WHERE product_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY received_date DESC NULLS LAST, id DESC) <= 12),
monthly AS (
  SELECT product_id, date_trunc('month', received_date) AS month, coalesce(sum(quantity_received), 0) AS received
  FROM recent WHERE received_date IS NOT NULL GROUP BY ALL),
need AS (SELECT product_id, trunc(avg(received) * 2)::BIGINT AS suggested FROM monthly GROUP BY ALL),
stock AS (
  SELECT b.product_id, b.id, b.expiry_date, quantity_remaining AS units, coalesce(cost_per_unit, 0) AS cost,
         greatest(coalesce(suggested, 0), 0) * greatest(date_diff('day', DATE '{as_of}', b.expiry_date), 0) // 60 AS wanted,
         sum(quantity_remaining) OVER first_expired AS held
  FROM inventory_batches b LEFT JOIN need USING (product_id)
  WHERE status = 'active' AND quantity_remaining > 0
  WINDOW first_expired AS (PARTITION BY b.product_id ORDER BY b.expiry_date NULLS LAST, b.id)),
used AS (
  SELECT *, held + least(0, min(wanted - held) OVER first_expired) AS so_far
  FROM stock WINDOW first_expired AS (PARTITION BY product_id ORDER BY expiry_date NULLS LAST, id)),
lost AS (
  SELECT product_id, units, cost, CASE WHEN expiry_date IS NULL THEN 0 ELSE
         units - so_far + coalesce(lag(so_far) OVER (PARTITION BY product_id ORDER BY expiry_date NULLS LAST, id), 0) END AS gone
  FROM used)
SELECT p.id AS product_id, p.name, sum(units)::BIGINT AS stock, sum(gone)::BIGINT AS lost_units,
       sum(gone * cost)::DECIMAL(18,4) AS lost_value
FROM products p JOIN lost ON lost.product_id = p.id GROUP BY p.id, p.name
