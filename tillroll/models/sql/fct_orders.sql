SELECT * EXCLUDE (customer_id, customer_zip_code_prefix, has_fx_rate),
       md5(ifnull(customer_unique_id, '_null_')) AS customer_key,
       order_purchased_at::DATE AS order_date,
       date_trunc('month', order_purchased_at)::DATE AS order_month,
       date_trunc('year', order_purchased_at)::DATE AS order_year,
       (order_purchased_at IS NOT NULL
        AND order_delivered_customer_date::DATE > order_estimated_delivery_date::DATE) IS TRUE AS is_late_delivery
FROM $orders_enriched
