SELECT customer_unique_id, DATE '2019-01-01' - last_transaction_date::DATE AS recency_days, total_transactions,
       total_payment_volume_usd AS clv_usd
FROM $customer_payment_history
WHERE customer_unique_id IS NOT NULL AND last_transaction_date IS NOT NULL
