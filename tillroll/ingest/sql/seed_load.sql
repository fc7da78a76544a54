WITH declared(target_table, names) AS (
    VALUES ('raw_orders', ['order_id', 'customer_id', 'order_status', 'order_purchase_timestamp',
                           'order_approved_at', 'order_delivered_carrier_date', 'order_delivered_customer_date',
                           'order_estimated_delivery_date']),
           ('raw_customers', ['customer_id', 'customer_unique_id', 'customer_city', 'customer_state',
                              'customer_zip_code_prefix']),
           ('raw_products', ['product_id', 'product_category_name', 'product_weight_g', 'product_length_cm',
                             'product_height_cm', 'product_width_cm']),
           ('raw_payments', ['order_id', 'payment_sequential', 'payment_type', 'payment_installments',
                             'payment_value']),
           ('raw_order_items', ['order_id', 'order_item_id', 'product_id', 'seller_id', 'shipping_limit_date',
                                'price', 'freight_value'])
), cells AS (
    SELECT target_table, column_name, outcome,
           if(layout[position] IN ('s', 't'), fields[position],
              TRY_CAST(fields[position] AS DECIMAL(38, 18))::VARCHAR) AS value
    FROM (SELECT target_table, unnest(names) AS column_name, generate_subscripts(names, 1) AS position FROM declared)
    LEFT JOIN $checked_csv_lines USING (target_table)
)
SELECT target_table, column_name,
       count(*) FILTER (outcome = 'loaded') AS loaded_rows,
       count(*) FILTER (outcome = 'rejected') AS rejected_rows,
       count(*) FILTER (outcome = 'loaded' AND value IS NULL) AS null_values,
       count(DISTINCT value) FILTER (outcome = 'loaded') AS distinct_values
FROM cells
GROUP BY ALL
