WITH figures(mart, schema_name, row_count, total, keyed_rows) AS (
    SELECT 'fct_orders', 'core', count(*), sum(order_total_usd), count(order_id) FROM $fct_orders
    UNION ALL
    SELECT 'fct_daily_revenue', 'core', count(*), sum(gross_revenue_usd), count(order_date) FROM $fct_daily_revenue
    UNION ALL
    SELECT 'dim_customers', 'core', count(*), sum(lifetime_value_usd), count(customer_unique_id) FROM $dim_customers
    UNION ALL
    SELECT 'dim_products', 'core', count(*), sum(total_revenue), count(product_id) FROM $dim_products
    UNION ALL
    SELECT 'fct_payment_operations', 'finance', count(*), sum(transaction_value_usd), count(order_id)
    FROM $fct_payment_operations
    UNION ALL
    SELECT 'fct_customer_kpis', 'finance', count(*), sum(clv_usd), count(customer_unique_id) FROM $fct_customer_kpis
)
SELECT mart, schema_name, row_count,
       ifnull(total, 0)::DECIMAL(18, 2) AS control_total,
       row_count - keyed_rows AS null_key_rows
FROM figures
