WITH per_person AS (
    SELECT customer_unique_id,
           count(*) AS total_transactions,
           count(*) FILTER (is_delivered) AS successful_transactions,
           count(*) FILTER (is_failed_transaction) AS failed_transactions,
           count(*) FILTER (is_installment_payment) AS installment_transaction_count,
           list(total_paid_usd) AS amounts,
           list(order_purchased_at) AS purchases,
           avg(max_installments) AS avg_installments,
           avg(days_to_approval) AS avg_days_to_approval,
           max(COLUMNS('customer_(city|state|zip_code_prefix)'))
    FROM $orders_enriched
    GROUP BY customer_unique_id
)
SELECT * EXCLUDE (amounts, purchases),
       list_sum(amounts)::DECIMAL(18, 2) AS total_payment_volume_usd,
       list_avg(amounts) AS avg_transaction_value_usd,
       list_min(amounts) AS min_transaction_value_usd,
       list_max(amounts) AS max_transaction_value_usd,
       list_min(purchases) AS first_transaction_date,
       list_max(purchases) AS last_transaction_date,
       last_transaction_date::DATE - first_transaction_date::DATE AS customer_tenure_days,
       round((100 * successful_transactions / total_transactions)::DECIMAL(18, 10), 2)
           AS transaction_success_rate_pct,
       round((100 * installment_transaction_count / total_transactions)::DECIMAL(18, 10), 2)
           AS installment_rate_pct,
       if(total_payment_volume_usd >= 500, 'High Value', if(total_payment_volume_usd >= 100, 'Mid Value', 'Low Value'))
           AS customer_segment
FROM per_person LEFT JOIN $dominant_payment_type USING (customer_unique_id)
