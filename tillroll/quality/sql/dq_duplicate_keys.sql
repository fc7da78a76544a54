WITH keyed(table_name, key, content) AS (
    SELECT 'raw_orders', [order_id], to_json(t) FROM raw_orders AS t
    UNION ALL SELECT 'raw_customers', [customer_id], to_json(t) FROM raw_customers AS t
    UNION ALL SELECT 'raw_products', [product_id], to_json(t) FROM raw_products AS t
    UNION ALL SELECT 'raw_order_items', [order_id, order_item_id::VARCHAR], to_json(t) FROM raw_order_items AS t
    UNION ALL SELECT 'raw_payments', [order_id, payment_sequential::VARCHAR], to_json(t) FROM raw_payments AS t
    UNION ALL SELECT 'raw_brl_usd_exchange_rate', [rate_date::VARCHAR], to_json(t) FROM raw_brl_usd_exchange_rate AS t
)
SELECT table_name,
       list_aggregate([ifnull(part, '_null_') FOR part IN key], 'string_agg', '-') AS key_text,
       md5(key_text) AS surrogate_key,
       row_count, distinct_rows
FROM (SELECT table_name, key, count(*) AS row_count, count(DISTINCT content) AS distinct_rows FROM keyed GROUP BY ALL)
WHERE row_count > 1
