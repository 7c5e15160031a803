WITH parsed AS (
  SELECT *,
         CASE WHEN regexp_full_match(expiry_date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN try_cast(expiry_date AS DATE) END AS e,
         CASE WHEN regexp_full_match(manufacturing_date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN try_cast(manufacturing_date AS DATE) END AS m
  FROM batch_feed),
ruled AS (
  SELECT seq, batch_number, e,
         CASE WHEN batch_number IS NULL THEN 'missing_batch_number'
              WHEN quantity_received < 1 THEN 'bad_quantity'
              WHEN cost_per_unit < 0 THEN 'negative_cost'
              WHEN (expiry_date IS NOT NULL AND e IS NULL)
                OR (manufacturing_date IS NOT NULL AND m IS NULL) THEN 'bad_date' END AS rule
  FROM parsed),
decided AS (
  SELECT r.*,
         coalesce(rule,
           CASE WHEN EXISTS (SELECT 1 FROM inventory_batches b WHERE b.batch_number = r.batch_number)
                  OR EXISTS (SELECT 1 FROM ruled g WHERE g.rule IS NULL AND g.batch_number = r.batch_number AND g.seq < r.seq)
                THEN 'duplicate_batch_number' END) AS reject_reason
  FROM ruled r)
SELECT seq,
       CASE WHEN reject_reason IS NULL THEN
         (SELECT coalesce(max(id), 0) FROM inventory_batches)
         + row_number() OVER (PARTITION BY reject_reason IS NULL ORDER BY seq) END AS id,
       batch_number,
       CASE WHEN reject_reason IS NULL THEN e END AS expiry_date,
       reject_reason
FROM decided
