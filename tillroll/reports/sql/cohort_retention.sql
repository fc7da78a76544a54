WITH orders AS $attributable_orders,
followed AS (
    SELECT customer_unique_id, min(order_month) AS cohort_month,
           unnest(generate_series(min(order_month), (SELECT max(order_month) FROM orders), INTERVAL 1 MONTH))::DATE
               AS observed
    FROM orders
    GROUP BY customer_unique_id
)
SELECT cohort_month, date_diff('month', cohort_month, observed)::INT AS months_since,
       count(DISTINCT followed.customer_unique_id) AS cohort_size,
       count(DISTINCT orders.customer_unique_id) AS active_customers,
       100 * active_customers / cohort_size AS retention_pct
FROM followed LEFT JOIN orders ON orders.customer_unique_id = followed.customer_unique_id AND order_month = observed
GROUP BY cohort_month, observed
