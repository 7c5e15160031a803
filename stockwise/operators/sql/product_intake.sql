WITH RECURSIVE feed AS (
  SELECT row_number() OVER (ORDER BY seq) AS rn, seq, sku, barcode,
         CASE WHEN sku IS NULL THEN 'missing_sku'
              WHEN name IS NULL THEN 'missing_name'
              WHEN unit_price < 0 OR cost_price < 0 THEN 'negative_price'
              WHEN reorder_level < 0 THEN 'negative_reorder_level' END AS rule
  FROM product_feed),
stored AS (
  SELECT coalesce(list(sku) FILTER (WHERE sku IS NOT NULL), []) AS skus,
         coalesce(list(barcode) FILTER (WHERE barcode IS NOT NULL), []) AS bcs
  FROM products),
walk(rn, seq, sku, barcode, reject_reason, skus, bcs) AS (
  SELECT 0, CAST(NULL AS BIGINT), CAST(NULL AS VARCHAR), CAST(NULL AS VARCHAR), CAST(NULL AS VARCHAR), skus, bcs
  FROM stored
  UNION ALL
  SELECT f.rn, f.seq, f.sku, f.barcode, d.reason,
         CASE WHEN d.reason IS NULL THEN list_append(w.skus, f.sku) ELSE w.skus END,
         CASE WHEN d.reason IS NULL AND f.barcode IS NOT NULL THEN list_append(w.bcs, f.barcode) ELSE w.bcs END
  FROM walk w
  JOIN feed f ON f.rn = w.rn + 1
  CROSS JOIN LATERAL (
    SELECT coalesce(f.rule,
             CASE WHEN list_contains(w.skus, f.sku) THEN 'duplicate_sku'
                  WHEN f.barcode IS NOT NULL AND list_contains(w.bcs, f.barcode) THEN 'duplicate_barcode'
             END) AS reason) d),
decided AS (SELECT seq, sku, barcode, reject_reason FROM walk WHERE rn > 0)
SELECT seq,
       CASE WHEN reject_reason IS NULL THEN
         (SELECT coalesce(max(id), 0) FROM products)
         + row_number() OVER (PARTITION BY reject_reason IS NULL ORDER BY seq) END AS id,
       sku, barcode, reject_reason
FROM decided
