SELECT *
FROM (
    SELECT DISTINCT order_id,
           concat_ws(',',
               CASE WHEN order_approved_at < order_purchase_timestamp THEN 'approved_before_purchase' END,
               CASE WHEN order_delivered_carrier_date < order_purchase_timestamp THEN 'shipped_before_purchase' END,
               CASE WHEN order_delivered_carrier_date < order_approved_at THEN 'shipped_before_approval' END,
               CASE WHEN order_delivered_customer_date < order_purchase_timestamp THEN 'delivered_before_purchase' END,
               CASE WHEN order_delivered_customer_date < order_approved_at THEN 'delivered_before_approval' END,
               CASE WHEN order_delivered_customer_date < order_delivered_carrier_date THEN 'delivered_before_shipping' END
           ) AS findings
    FROM raw_orders
)
WHERE findings <> ''
