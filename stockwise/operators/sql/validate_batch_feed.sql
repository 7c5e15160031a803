WITH parsed AS (
  SELECT *,
         CASE WHEN regexp_full_match(expiry_date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN try_cast(expiry_date AS DATE) END AS e,
         CASE WHEN regexp_full_match(manufacturing_date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN try_cast(manufacturing_date AS DATE) END AS m
  FROM batch_feed)
SELECT seq,
       CASE WHEN batch_number IS NULL THEN 'missing_batch_number'
            WHEN quantity_received < 1 THEN 'bad_quantity'
            WHEN cost_per_unit < 0 THEN 'negative_cost'
            WHEN (expiry_date IS NOT NULL AND e IS NULL)
              OR (manufacturing_date IS NOT NULL AND m IS NULL) THEN 'bad_date' END AS reason
FROM parsed
