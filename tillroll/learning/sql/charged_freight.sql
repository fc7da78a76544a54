SELECT order_id, count(*) AS item_rows, sum(freight_value)::DECIMAL(18, 2) AS freight_brl
FROM raw_order_items
WHERE freight_value IS NOT NULL
  AND order_id IN (SELECT order_id FROM raw_orders WHERE order_purchase_timestamp >= '2018-07-01')
GROUP BY order_id
