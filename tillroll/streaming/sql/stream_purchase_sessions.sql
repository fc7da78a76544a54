WITH gaps AS (
    SELECT *,
           order_purchased_at - lag(order_purchased_at) OVER (PARTITION BY customer_unique_id
                                                              ORDER BY order_purchased_at) AS gap
    FROM $attributable_orders
), numbered AS (
    SELECT *,
           count(*) FILTER (gap > INTERVAL 30 MINUTE)
               OVER (PARTITION BY customer_unique_id ORDER BY order_purchased_at) AS visit
    FROM gaps
)
SELECT customer_unique_id,
       min(order_purchased_at) AS session_start,
       max(order_purchased_at) AS session_end,
       count(*) AS order_count,
       sum(total_paid_brl)::DECIMAL(18, 2) AS total_paid_brl
FROM numbered
GROUP BY customer_unique_id, visit
