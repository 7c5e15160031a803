SELECT seq,
       CASE WHEN sku IS NULL THEN 'missing_sku'
            WHEN name IS NULL THEN 'missing_name'
            WHEN unit_price < 0 OR cost_price < 0 THEN 'negative_price'
            WHEN reorder_level < 0 THEN 'negative_reorder_level' END AS reason
FROM product_feed
