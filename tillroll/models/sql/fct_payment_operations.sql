SELECT order_id, customer_unique_id, customer_city, customer_state, customer_zip_code_prefix,
       order_purchased_at, order_approved_at, order_delivered_customer_date, order_status,
       primary_payment_type, max_installments, is_installment_payment, is_delivered, is_failed_transaction,
       days_to_approval, days_to_deliver, is_late_delivery,
       order_date AS transaction_date, order_year AS transaction_year, months.*,
       total_paid_usd AS transaction_value_usd, total_paid_brl AS transaction_value_brl,
       total_freight_usd AS processing_fee_usd, total_item_price_usd AS service_revenue_usd,
       round((100 * total_freight_usd / nullif(total_paid_usd, 0))::DECIMAL(28, 10), 2)::DECIMAL(18, 2)
           AS processing_fee_pct,
       round((100 * total_paid_usd / nullif(monthly_tpv_usd, 0))::DECIMAL(28, 12), 2)::DECIMAL(18, 2)
           AS pct_of_monthly_tpv,
       (days_to_approval > 2) IS TRUE AS is_approval_sla_breached,
       is_delivered::INT AS is_success_int,
       is_failed_transaction::INT AS is_failure_int
FROM $fct_orders
JOIN (SELECT order_id, customer_zip_code_prefix FROM $orders_enriched) USING (order_id)
LEFT JOIN $monthly_payment_context AS months ON transaction_month = order_month
