SELECT seq, id, supplier_id,
       'PO-' || strftime(requested_at, '%Y%m%d-%H%M%S') || '-' || CAST(id AS VARCHAR) AS po_number,
       CAST(requested_at AS DATE) AS order_date,
       CAST(coalesce(list_sum(list_transform(items, lambda x: coalesce(CAST(x.quantity AS DECIMAL(38,4)) * x.unit_price, 0))), 0)
            AS DECIMAL(18,4)) AS total_amount,
       'pending' AS status, 'normal' AS priority
FROM (SELECT *, row_number() OVER (ORDER BY seq) AS id FROM order_requests)
