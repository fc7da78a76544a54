WITH balances AS (
    SELECT order_id, known, total_items, payment_method_used,
           ifnull(order_total_brl, 0) AS order_total_brl,
           ifnull(total_paid_brl, 0) AS total_paid_brl
    FROM (SELECT DISTINCT order_id, true AS known FROM raw_orders)
    FULL JOIN $order_item_rollup USING (order_id)
    FULL JOIN $order_payment_rollup USING (order_id)
)
SELECT order_id, order_total_brl, total_paid_brl,
       (total_paid_brl - order_total_brl)::DECIMAL(18, 2) AS difference_brl,
       CASE WHEN known IS NULL THEN 'no_order'
            WHEN total_items IS NULL THEN 'no_items'
            WHEN payment_method_used IS NULL THEN 'no_payment'
            WHEN difference_brl > 0 THEN 'overpaid'
            WHEN difference_brl < 0 THEN 'underpaid' END AS finding
FROM balances
WHERE order_id IS NOT NULL AND finding IS NOT NULL
