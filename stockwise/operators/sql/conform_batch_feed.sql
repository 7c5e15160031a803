WITH parsed AS (
  SELECT seq, batch_number, expiry_date AS e_text, manufacturing_date AS m_text,
         CASE WHEN regexp_full_match(expiry_date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN try_cast(expiry_date AS DATE) END AS e,
         CASE WHEN regexp_full_match(manufacturing_date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN try_cast(manufacturing_date AS DATE) END AS m
  FROM batch_feed)
SELECT seq, batch_number, e AS expiry_date, m AS manufacturing_date, 'active' AS status,
       CASE WHEN e_text IS NOT NULL AND e IS NULL THEN 'expiry_date'
            WHEN m_text IS NOT NULL AND m IS NULL THEN 'manufacturing_date' END AS cast_error
FROM parsed
