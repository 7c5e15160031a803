SELECT id, name,
       CASE WHEN name IS NULL THEN 'missing_name'
            WHEN lead_time_days < 0 THEN 'negative_lead_time'
            WHEN credit_limit < 0 THEN 'negative_credit_limit' END AS reason
FROM suppliers
