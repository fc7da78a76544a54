SELECT DISTINCT order_id, order_delivered_customer_date::DATE > order_estimated_delivery_date::DATE AS is_late
FROM raw_orders
WHERE order_purchase_timestamp >= '2018-07-01' AND is_late IS NOT NULL
