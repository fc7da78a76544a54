WITH orders AS (
    SELECT DISTINCT order_id, order_purchase_timestamp FROM raw_orders
), paid AS (
    SELECT order_id, count(*) AS n, sum(payment_value) AS amount FROM raw_payments GROUP BY order_id
)
SELECT order_id,
       if(orders.order_id IS NULL, 'orphan', if(n IS NULL, 'unpaid', 'matched')) AS match_state,
       order_purchase_timestamp AS order_purchased_at,
       ifnull(n, 0) AS payment_rows,
       ifnull(amount, 0)::DECIMAL(18, 2) AS total_paid_brl
FROM orders FULL JOIN paid USING (order_id)
WHERE order_id IS NOT NULL
