WITH orders AS (
    SELECT *, true AS is_before FROM $fct_orders
    UNION ALL
    SELECT *, false FROM $current_order_fact
), days AS (
    SELECT order_date,
           count(*) FILTER (is_before) AS total_orders_before,
           count(*) FILTER (NOT is_before) AS total_orders_after,
           sum(if(is_before, order_total_usd, 0))::DECIMAL(18, 2) AS gross_revenue_usd_before,
           sum(if(is_before, 0, order_total_usd))::DECIMAL(18, 2) AS gross_revenue_usd_after,
           count(*) FILTER (is_before AND is_late_delivery) AS late_deliveries_before,
           count(*) FILTER (NOT is_before AND is_late_delivery) AS late_deliveries_after
    FROM orders
    WHERE NOT is_failed_transaction
    GROUP BY order_date
)
SELECT *, (gross_revenue_usd_after - gross_revenue_usd_before)::DECIMAL(18, 2) AS revenue_change_usd
FROM days
WHERE total_orders_before <> total_orders_after
   OR late_deliveries_before <> late_deliveries_after
   OR revenue_change_usd <> 0
