SELECT order_id,
       count(*) AS total_items,
       ifnull(sum(price), 0)::DECIMAL(18, 2) AS total_item_price_brl,
       ifnull(sum(freight_value), 0)::DECIMAL(18, 2) AS total_freight_brl,
       ifnull(sum(price + freight_value), 0)::DECIMAL(18, 2) AS order_total_brl
FROM raw_order_items
GROUP BY order_id
