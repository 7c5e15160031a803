SELECT seq,
       CASE WHEN items IS NULL OR len(items) < 1 OR len(items) > 10 THEN 'bad_item_count'
            WHEN len(list_filter(items, lambda x: x IS NULL OR x.product_id IS NULL
                                       OR coalesce(x.quantity < 1, true)
                                       OR coalesce(x.unit_price < 0.01, true))) > 0 THEN 'bad_item'
       END AS reason
FROM order_requests
