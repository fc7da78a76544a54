SELECT seller_id,
       count(*) AS item_rows,
       ifnull(sum(price), 0)::DECIMAL(18, 2) AS revenue_brl,
       ifnull(sum(freight_value), 0)::DECIMAL(18, 2) AS freight_brl,
       count(DISTINCT order_id) AS total_orders,
       count(DISTINCT product_id) AS products_sold,
       count(DISTINCT customer_unique_id) AS unique_customers,
       count(DISTINCT order_id) FILTER (is_failed_transaction) AS failed_orders,
       count(DISTINCT order_id) FILTER (is_late_delivery) AS late_orders,
       count(DISTINCT order_id) FILTER (order_delivered_carrier_date > shipping_limit_date) AS missed_deadline_orders
FROM raw_order_items JOIN $fct_orders USING (order_id)
WHERE seller_id IS NOT NULL
GROUP BY seller_id
