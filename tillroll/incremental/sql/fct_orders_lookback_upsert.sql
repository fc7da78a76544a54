WITH lookback AS (SELECT INTERVAL 30 DAY)
SELECT order_id, customer_key, order_status, order_purchased_at, order_month, order_total_usd, total_paid_usd,
       days_to_deliver, is_failed_transaction, is_late_delivery, loaded_in_run
FROM $incrementally_loaded_fact
