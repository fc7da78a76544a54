SELECT customer_state, order_month,
       count(*) AS transactions,
       count(days_to_deliver) FILTER (order_estimated_delivery_date IS NOT NULL) AS measured,
       count(*) FILTER (is_late_delivery) AS late_deliveries,
       100 * late_deliveries / transactions AS late_rate_pct,
       avg(days_to_deliver) AS avg_days_to_deliver,
       avg(order_delivered_customer_date::DATE - order_estimated_delivery_date::DATE) FILTER (is_late_delivery)
           AS avg_days_late
FROM $fct_orders
GROUP BY customer_state, order_month
