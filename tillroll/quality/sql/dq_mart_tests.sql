WITH fct_orders AS $fct_orders,
fct_daily_revenue AS $fct_daily_revenue,
dim_customers AS $dim_customers,
dim_products AS $dim_products,
fct_payment_operations AS $fct_payment_operations,
fct_customer_kpis AS $fct_customer_kpis,
tests(table_name, column_name, kinds, accepted) AS (
    VALUES ('fct_orders', 'order_id', ['unique', 'not_null'], NULL::VARCHAR[]),
           ('fct_orders', 'customer_key', ['not_null'], NULL::VARCHAR[]),
           ('fct_orders', 'customer_unique_id', ['not_null', 'relationships'],
            (SELECT list(customer_unique_id) FROM dim_customers)),
           ('fct_daily_revenue', 'order_date', ['unique', 'not_null'], NULL::VARCHAR[]),
           ('dim_customers', 'customer_key', ['unique', 'not_null'], NULL::VARCHAR[]),
           ('dim_customers', 'customer_unique_id', ['unique', 'not_null'], NULL::VARCHAR[]),
           ('dim_customers', 'customer_segment', ['accepted_values'],
            ['VIP', 'LOYAL', 'ACTIVE', 'PROSPECT']),
           ('dim_products', 'product_key', ['unique', 'not_null'], NULL::VARCHAR[]),
           ('fct_payment_operations', 'order_id', ['unique', 'not_null'], NULL::VARCHAR[]),
           ('fct_payment_operations', 'transaction_value_usd', ['not_null'], NULL::VARCHAR[]),
           ('fct_customer_kpis', 'customer_unique_id', ['unique', 'not_null'], NULL::VARCHAR[]),
           ('fct_customer_kpis', 'clv_percentile_tier', ['accepted_values'],
            ['Top 10%', 'Top 25%', 'Above Median', 'Below Median', 'Bottom 25%']),
           ('fct_customer_kpis', 'payment_risk_tier', ['accepted_values'],
            ['High Risk', 'Medium Risk', 'Low Risk'])
), cells(table_name, column_name, value) AS (
    SELECT 'fct_orders', 'order_id', order_id::VARCHAR FROM fct_orders
    UNION ALL SELECT 'fct_orders', 'customer_key', customer_key::VARCHAR FROM fct_orders
    UNION ALL SELECT 'fct_orders', 'customer_unique_id', customer_unique_id::VARCHAR FROM fct_orders
    UNION ALL SELECT 'fct_daily_revenue', 'order_date', order_date::VARCHAR FROM fct_daily_revenue
    UNION ALL SELECT 'dim_customers', 'customer_key', customer_key::VARCHAR FROM dim_customers
    UNION ALL SELECT 'dim_customers', 'customer_unique_id', customer_unique_id::VARCHAR FROM dim_customers
    UNION ALL SELECT 'dim_customers', 'customer_segment', customer_segment::VARCHAR FROM dim_customers
    UNION ALL SELECT 'dim_products', 'product_key', product_key::VARCHAR FROM dim_products
    UNION ALL SELECT 'fct_payment_operations', 'order_id', order_id::VARCHAR FROM fct_payment_operations
    UNION ALL SELECT 'fct_payment_operations', 'transaction_value_usd', transaction_value_usd::VARCHAR FROM fct_payment_operations
    UNION ALL SELECT 'fct_customer_kpis', 'customer_unique_id', customer_unique_id::VARCHAR FROM fct_customer_kpis
    UNION ALL SELECT 'fct_customer_kpis', 'clv_percentile_tier', clv_percentile_tier::VARCHAR FROM fct_customer_kpis
    UNION ALL SELECT 'fct_customer_kpis', 'payment_risk_tier', payment_risk_tier::VARCHAR FROM fct_customer_kpis
)
SELECT * FROM $column_test_results
