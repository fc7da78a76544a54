WITH joined AS (
    SELECT orders.*, accounts.* EXCLUDE (customer_id),
           ifnull(total_items, 0) AS total_items,
           ifnull(total_item_price_brl, 0) AS total_item_price_brl,
           ifnull(total_freight_brl, 0) AS total_freight_brl,
           ifnull(order_total_brl, 0) AS order_total_brl,
           ifnull(total_paid_brl, 0) AS total_paid_brl,
           ifnull(payment_method_used, 0) AS payment_method_used,
           ifnull(max_installments, 1) AS max_installments,
           primary_payment_type,
           exchange_rate_to_usd IS NOT NULL AS has_fx_rate,
           ifnull(exchange_rate_to_usd, 0)::DECIMAL(19, 5) AS rate
    FROM (SELECT DISTINCT * FROM $stg_orders) AS orders
    LEFT JOIN (SELECT DISTINCT * FROM $stg_customers) AS accounts USING (customer_id)
    LEFT JOIN $order_item_rollup USING (order_id)
    LEFT JOIN $order_payment_rollup USING (order_id)
    LEFT JOIN $stg_exchange_rates ON rate_date = order_purchased_at::DATE AND currency_code = 'BRL'
)
SELECT * EXCLUDE (rate),
       order_delivered_customer_date::DATE - order_purchased_at::DATE AS days_to_deliver,
       order_approved_at::DATE - order_purchased_at::DATE AS days_to_approval,
       round(total_item_price_brl * rate, 2)::DECIMAL(18, 2) AS total_item_price_usd,
       round(total_freight_brl * rate, 2)::DECIMAL(18, 2) AS total_freight_usd,
       round(order_total_brl * rate, 2)::DECIMAL(18, 2) AS order_total_usd,
       round(total_paid_brl * rate, 2)::DECIMAL(18, 2) AS total_paid_usd,
       max_installments > 1 AS is_installment_payment,
       (order_status = 'DELIVERED') IS TRUE AS is_delivered,
       (order_status IN ('CANCELED', 'UNAVAILABLE')) IS TRUE AS is_failed_transaction
FROM joined
