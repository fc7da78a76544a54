SELECT order_id, order_status
FROM $stg_orders ANTI JOIN raw_order_items USING (order_id)
WHERE order_status = 'DELIVERED'
