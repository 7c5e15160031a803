WITH RECURSIVE feed AS (
  SELECT row_number() OVER (ORDER BY seq) AS rn, seq, sku, barcode FROM product_feed),
stored AS (
  SELECT coalesce(list(sku) FILTER (WHERE sku IS NOT NULL), []) AS skus,
         coalesce(list(barcode) FILTER (WHERE barcode IS NOT NULL), []) AS bcs
  FROM products),
walk(rn, seq, reject_reason, skus, bcs) AS (
  SELECT 0, CAST(NULL AS BIGINT), CAST(NULL AS VARCHAR), skus, bcs FROM stored
  UNION ALL
  SELECT f.rn, f.seq, d.reason,
         CASE WHEN d.reason IS NULL AND f.sku IS NOT NULL THEN list_append(w.skus, f.sku) ELSE w.skus END,
         CASE WHEN d.reason IS NULL AND f.barcode IS NOT NULL THEN list_append(w.bcs, f.barcode) ELSE w.bcs END
  FROM walk w
  JOIN feed f ON f.rn = w.rn + 1
  CROSS JOIN LATERAL (
    SELECT CASE WHEN f.sku IS NOT NULL AND list_contains(w.skus, f.sku) THEN 'duplicate_sku'
                WHEN f.barcode IS NOT NULL AND list_contains(w.bcs, f.barcode) THEN 'duplicate_barcode'
           END AS reason) d)
SELECT seq, reject_reason FROM walk WHERE rn > 0
