-- The raw tables defined here hide the input tables of the same names from the statements used below.
WITH loaded AS (
    SELECT * FROM $checked_csv_lines WHERE outcome = 'loaded'
), entities AS (
    SELECT DISTINCT ON (target_table, fields[1]) * FROM loaded WHERE fields[1] IS NOT NULL ORDER BY line_id DESC
), raw_orders AS (
    SELECT fields[1] AS order_id, fields[2] AS customer_id, fields[3] AS order_status,
           TRY_CAST(fields[4] AS TIMESTAMP) AS order_purchase_timestamp,
           TRY_CAST(fields[5] AS TIMESTAMP) AS order_approved_at,
           TRY_CAST(fields[6] AS TIMESTAMP) AS order_delivered_carrier_date,
           TRY_CAST(fields[7] AS TIMESTAMP) AS order_delivered_customer_date,
           TRY_CAST(fields[8] AS TIMESTAMP) AS order_estimated_delivery_date
    FROM entities WHERE target_table = 'raw_orders'
), raw_customers AS (
    SELECT fields[1] AS customer_id, fields[2] AS customer_unique_id, fields[3] AS customer_city,
           fields[4] AS customer_state, fields[5] AS customer_zip_code_prefix
    FROM entities WHERE target_table = 'raw_customers'
), raw_products AS (
    SELECT fields[1] AS product_id, fields[2] AS product_category_name,
           TRY_CAST(fields[3] AS DOUBLE) AS product_weight_g, TRY_CAST(fields[4] AS DOUBLE) AS product_length_cm,
           TRY_CAST(fields[5] AS DOUBLE) AS product_height_cm, TRY_CAST(fields[6] AS DOUBLE) AS product_width_cm
    FROM entities WHERE target_table = 'raw_products'
), raw_payments AS (
    SELECT fields[1] AS order_id, TRY_CAST(fields[2] AS INT) AS payment_sequential, fields[3] AS payment_type,
           TRY_CAST(fields[4] AS INT) AS payment_installments, TRY_CAST(fields[5] AS DECIMAL(18, 2)) AS payment_value
    FROM loaded WHERE target_table = 'raw_payments'
), raw_order_items AS (
    SELECT fields[1] AS order_id, fields[3] AS product_id,
           TRY_CAST(fields[6] AS DECIMAL(18, 2)) AS price, TRY_CAST(fields[7] AS DECIMAL(18, 2)) AS freight_value
    FROM loaded WHERE target_table = 'raw_order_items'
), raw_brl_usd_exchange_rate AS $fx_rate_ingest,
failed AS (
    SELECT table_name AS mart, count(*) FILTER (status = 'fail') AS failed_tests FROM $dq_mart_tests GROUP BY ALL
)
SELECT mart, row_count, control_total, failed_tests,
       if(mart IN ('fct_orders', 'dim_products'), NULL, row_count) AS exported_rows
FROM $warehouse_full_refresh JOIN failed USING (mart)
