WITH tests(table_name, column_name, kinds, accepted) AS (
    VALUES ('raw_orders', 'order_id', ['unique', 'not_null'], NULL::VARCHAR[]),
           ('raw_orders', 'order_purchase_timestamp', ['not_null'], NULL::VARCHAR[]),
           ('raw_customers', 'customer_id', ['unique', 'not_null'], NULL::VARCHAR[]),
           ('raw_customers', 'customer_unique_id', ['not_null'], NULL::VARCHAR[]),
           ('raw_products', 'product_id', ['unique', 'not_null'], NULL::VARCHAR[]),
           ('raw_payments', 'order_id', ['not_null'], NULL::VARCHAR[]),
           ('raw_order_items', 'order_id', ['not_null'], NULL::VARCHAR[]),
           ('raw_order_items', 'product_id', ['not_null'], NULL::VARCHAR[]),
           ('raw_brl_usd_exchange_rate', 'rate_date', ['unique', 'not_null'], NULL::VARCHAR[]),
           ('raw_brl_usd_exchange_rate', 'exchange_rate_to_usd', ['not_null'], NULL::VARCHAR[])
), cells(table_name, column_name, value) AS (
    SELECT 'raw_orders', 'order_id', order_id::VARCHAR FROM raw_orders
    UNION ALL SELECT 'raw_orders', 'order_purchase_timestamp', order_purchase_timestamp::VARCHAR FROM raw_orders
    UNION ALL SELECT 'raw_customers', 'customer_id', customer_id::VARCHAR FROM raw_customers
    UNION ALL SELECT 'raw_customers', 'customer_unique_id', customer_unique_id::VARCHAR FROM raw_customers
    UNION ALL SELECT 'raw_products', 'product_id', product_id::VARCHAR FROM raw_products
    UNION ALL SELECT 'raw_payments', 'order_id', order_id::VARCHAR FROM raw_payments
    UNION ALL SELECT 'raw_order_items', 'order_id', order_id::VARCHAR FROM raw_order_items
    UNION ALL SELECT 'raw_order_items', 'product_id', product_id::VARCHAR FROM raw_order_items
    UNION ALL SELECT 'raw_brl_usd_exchange_rate', 'rate_date', rate_date::VARCHAR FROM raw_brl_usd_exchange_rate
    UNION ALL SELECT 'raw_brl_usd_exchange_rate', 'exchange_rate_to_usd', exchange_rate_to_usd::VARCHAR FROM raw_brl_usd_exchange_rate
)
SELECT * FROM $column_test_results
