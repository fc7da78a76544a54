SELECT * EXCLUDE (order_status, order_purchase_timestamp),
       order_purchase_timestamp AS order_purchased_at,
       upper(trim(order_status, ' ')) AS order_status
FROM raw_orders
