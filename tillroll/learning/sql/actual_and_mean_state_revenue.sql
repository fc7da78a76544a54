WITH orders AS (SELECT * FROM $fct_orders WHERE NOT is_failed_transaction AND customer_state IS NOT NULL),
states AS (
    SELECT customer_state,
           sum(order_total_usd) / (DATE '2018-10-01' - (SELECT min(order_date) FROM orders)) AS baseline_usd
    FROM orders
    WHERE order_date < '2018-10-01'
    GROUP BY customer_state
)
SELECT customer_state, order_date, ifnull(sum(order_total_usd), 0)::DECIMAL(18, 2) AS actual_usd, baseline_usd
FROM (SELECT *, DATE '2018-10-01' + unnest(range(28))::INT AS order_date FROM states)
LEFT JOIN orders USING (customer_state, order_date)
GROUP BY customer_state, order_date, baseline_usd
