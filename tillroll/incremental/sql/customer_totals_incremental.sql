WITH merged AS $order_updates_merge
SELECT customer_unique_id, total_transactions, successful_transactions, failed_transactions,
       total_payment_volume_usd AS clv_usd, first_transaction_date, last_transaction_date, customer_segment
FROM (
    WITH raw_orders AS (SELECT * EXCLUDE (update_id, origin) FROM merged) SELECT * FROM $customer_payment_history
)
WHERE customer_unique_id IS NOT NULL
