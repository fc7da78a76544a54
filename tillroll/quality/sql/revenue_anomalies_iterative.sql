-- Each step scores the days that the step before kept, for the states in which that step removed something.
WITH RECURSIVE passes AS (
    SELECT customer_state, order_date, sum(order_total_usd)::DECIMAL(18, 2) AS gross_revenue_usd,
           0 AS found_in_round, 0::DOUBLE AS z_score
    FROM $fct_orders
    WHERE NOT is_failed_transaction AND order_date IS NOT NULL
    GROUP BY customer_state, order_date
    UNION ALL
    SELECT customer_state, order_date, gross_revenue_usd, found_in_round + 1,
           round(abs(gross_revenue_usd - avg(gross_revenue_usd) OVER state)
                 / nullif(stddev_samp(gross_revenue_usd) OVER state, 0), 2)
    FROM (SELECT * FROM passes QUALIFY found_in_round = 0 OR max(z_score) OVER (PARTITION BY customer_state) > 3)
    WHERE z_score <= 3
    WINDOW state AS (PARTITION BY customer_state)
)
SELECT * FROM passes WHERE z_score > 3
