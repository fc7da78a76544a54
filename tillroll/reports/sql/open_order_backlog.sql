WITH orders AS (
    SELECT * FROM $fct_orders WHERE order_date IS NOT NULL AND NOT is_failed_transaction
), days AS (
    SELECT unnest(generate_series(min(order_date), max(order_date), INTERVAL 1 DAY))::DATE AS backlog_date FROM orders
)
SELECT backlog_date,
       count(order_id) AS open_orders,
       count(*) FILTER (order_estimated_delivery_date::DATE < backlog_date) AS overdue_orders,
       ifnull(sum(total_paid_brl), 0)::DECIMAL(18, 2) AS open_paid_brl
FROM days
LEFT JOIN orders ON order_date <= backlog_date
                AND ifnull(order_delivered_customer_date::DATE, 'infinity') > backlog_date
GROUP BY backlog_date
