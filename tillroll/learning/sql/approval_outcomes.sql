SELECT DISTINCT order_id, order_approved_at::DATE - order_purchase_timestamp::DATE > 2 AS is_breached
FROM raw_orders
WHERE order_purchase_timestamp >= '2018-07-01' AND is_breached IS NOT NULL
