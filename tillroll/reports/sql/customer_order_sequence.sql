SELECT order_id, customer_unique_id,
       row_number() OVER history AS order_number,
       order_date - lag(order_date) OVER history AS days_since_previous,
       (sum(total_paid_usd) OVER history)::DECIMAL(18, 2) AS running_clv_usd,
       if(running_clv_usd >= 500, 'High Value', if(running_clv_usd >= 100, 'Mid Value', 'Low Value'))
           AS segment_at_order,
       count(*) OVER (PARTITION BY customer_unique_id ORDER BY order_date
                      RANGE BETWEEN INTERVAL 90 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING) AS orders_prior_90d
FROM $attributable_orders
WINDOW history AS (PARTITION BY customer_unique_id ORDER BY order_purchased_at, order_id)
