WITH figures(mart, row_count, total, cities, characters) AS (
    SELECT 'fct_payment_operations', count(*), sum(transaction_value_usd), count(customer_city),
           ifnull(sum(length(customer_city)), 0)
    FROM $fct_payment_operations
    UNION ALL
    SELECT 'fct_customer_kpis', count(*), sum(clv_usd), count(customer_city), ifnull(sum(length(customer_city)), 0)
    FROM $fct_customer_kpis
    UNION ALL
    SELECT 'fct_daily_revenue', count(*), sum(gross_revenue_usd), NULL, NULL FROM $fct_daily_revenue
    UNION ALL
    SELECT 'dim_customers', count(*), sum(lifetime_value_usd), count(customer_city),
           ifnull(sum(length(customer_city)), 0)
    FROM $dim_customers
)
SELECT mart, row_count,
       ifnull(total, 0)::DECIMAL(18, 2) AS control_total,
       row_count - cities AS null_cities,
       characters::BIGINT AS city_chars
FROM figures
