WITH checks(check_name, action, failures) AS (
    SELECT 'mart_keys_unique', 'block', sum(failures)::BIGINT FROM $dq_mart_tests WHERE test = 'unique'
    UNION ALL SELECT 'known_customer', 'block', count(*)
              FROM $fct_orders ANTI JOIN $dim_customers USING (customer_unique_id)
    UNION ALL SELECT 'payment_has_order', 'block', count(*) FROM $dq_orphan_payments
    UNION ALL SELECT 'positive_payment', 'block', count(*) FROM $dq_nonpositive_payments
    UNION ALL SELECT 'delivered_has_items', 'block', count(*) FROM $dq_delivered_without_items
    UNION ALL SELECT 'revenue_within_3_sigma', 'warn', count(*) FROM $dq_revenue_anomalies
    UNION ALL SELECT 'orders_fresh', 'alert', count(*)
              FROM $source_freshness WHERE as_of = TIMESTAMP '2018-12-22 12:00:00' AND status <> 'pass'
)
SELECT *,
       if(failures = 0, 'pass', action) AS status,
       bool_or(failures > 0 AND action = 'block') OVER () AS run_blocked
FROM checks
