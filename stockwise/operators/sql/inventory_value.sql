SELECT CAST(round_even(coalesce(sum(CAST(quantity_remaining AS DECIMAL(38,4)) * cost_per_unit), 0), 2)
            AS DECIMAL(18,2)) AS total_value
FROM inventory_batches WHERE status = 'active'
