WITH stg_orders AS $stg_orders,
stg_customers AS $stg_customers,
stg_products AS $stg_products,
stg_payments AS $stg_payments,
stg_order_items AS $stg_order_items,
stg_exchange_rates AS $stg_exchange_rates,
tests(table_name, column_name, kinds, accepted) AS (
    VALUES ('stg_orders', 'order_id', ['unique', 'not_null'], NULL::VARCHAR[]),
           ('stg_orders', 'order_status', ['accepted_values'],
            ['DELIVERED', 'SHIPPED', 'CANCELED', 'UNAVAILABLE', 'INVOICED', 'PROCESSING', 'CREATED', 'APPROVED']),
           ('stg_customers', 'customer_id', ['unique', 'not_null'], NULL::VARCHAR[]),
           ('stg_products', 'product_id', ['unique', 'not_null'], NULL::VARCHAR[]),
           ('stg_payments', 'order_id', ['not_null'], NULL::VARCHAR[]),
           ('stg_order_items', 'order_id', ['not_null'], NULL::VARCHAR[]),
           ('stg_order_items', 'product_id', ['not_null'], NULL::VARCHAR[]),
           ('stg_exchange_rates', 'rate_date', ['unique', 'not_null'], NULL::VARCHAR[]),
           ('stg_exchange_rates', 'exchange_rate_to_usd', ['not_null'], NULL::VARCHAR[])
), cells(table_name, column_name, value) AS (
    SELECT 'stg_orders', 'order_id', order_id::VARCHAR FROM stg_orders
    UNION ALL SELECT 'stg_orders', 'order_status', order_status::VARCHAR FROM stg_orders
    UNION ALL SELECT 'stg_customers', 'customer_id', customer_id::VARCHAR FROM stg_customers
    UNION ALL SELECT 'stg_products', 'product_id', product_id::VARCHAR FROM stg_products
    UNION ALL SELECT 'stg_payments', 'order_id', order_id::VARCHAR FROM stg_payments
    UNION ALL SELECT 'stg_order_items', 'order_id', order_id::VARCHAR FROM stg_order_items
    UNION ALL SELECT 'stg_order_items', 'product_id', product_id::VARCHAR FROM stg_order_items
    UNION ALL SELECT 'stg_exchange_rates', 'rate_date', rate_date::VARCHAR FROM stg_exchange_rates
    UNION ALL SELECT 'stg_exchange_rates', 'exchange_rate_to_usd', exchange_rate_to_usd::VARCHAR FROM stg_exchange_rates
)
SELECT * FROM $column_test_results
