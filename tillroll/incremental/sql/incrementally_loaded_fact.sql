-- Expects the enclosing statement to define `lookback`, one row with an interval.
WITH extracted AS $fct_orders,
taken AS (
    SELECT * FROM $current_order_fact
    WHERE order_purchased_at > (SELECT max(order_purchased_at) FROM extracted) - (SELECT * FROM lookback)
       OR (SELECT max(order_purchased_at) FROM extracted) IS NULL
)
SELECT *, 1 AS loaded_in_run FROM extracted ANTI JOIN taken USING (order_id)
UNION ALL
SELECT *, 2 FROM taken
