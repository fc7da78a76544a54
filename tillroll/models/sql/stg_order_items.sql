SELECT * RENAME (order_item_id AS line_item_number, shipping_limit_date AS shipping_limit_at, price AS item_price),
       (price + freight_value)::DECIMAL(18, 2) AS item_total
FROM raw_order_items
