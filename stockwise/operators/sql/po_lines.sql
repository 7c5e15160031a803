WITH h AS (SELECT seq, row_number() OVER (ORDER BY seq) AS po_id, items FROM order_requests),
e AS (SELECT po_id, unnest(items) AS item, unnest(generate_series(1, len(items))) AS position FROM h)
SELECT po_id, CAST(position AS INTEGER) AS position, item.product_id AS product_id,
       item.quantity AS quantity_ordered, item.unit_price AS unit_price,
       CAST(CAST(item.quantity AS DECIMAL(38,4)) * item.unit_price AS DECIMAL(18,4)) AS total_price,
       CAST(NULL AS BIGINT) AS quantity_received
FROM e
