SELECT order_date,
       count(*) AS total_orders,
       count(DISTINCT customer_key) AS unique_customers,
       sum(total_items)::BIGINT AS total_items_sold,
       sum(order_total_usd)::DECIMAL(18, 2) AS gross_revenue_usd,
       sum(total_freight_usd)::DECIMAL(18, 2) AS processing_fee_revenue_usd,
       sum(total_item_price_usd)::DECIMAL(18, 2) AS service_revenue_usd,
       sum(order_total_brl)::DECIMAL(18, 2) AS gross_revenue_brl,
       round(avg(order_total_usd)::DECIMAL(18, 9), 2) AS avg_transaction_value_usd,
       round(avg(total_items)::DECIMAL(18, 9), 2) AS avg_items_per_transaction,
       count(*) FILTER (is_installment_payment) AS installment_transactions,
       round(avg(max_installments)::DECIMAL(18, 9), 2) AS avg_installments,
       round(avg(days_to_deliver)::DECIMAL(18, 9), 2) AS avg_delivery_days,
       round(avg(days_to_approval)::DECIMAL(18, 9), 2) AS avg_approval_days,
       count(*) FILTER (is_late_delivery) AS late_deliveries
FROM $fct_orders
WHERE NOT is_failed_transaction
GROUP BY order_date
