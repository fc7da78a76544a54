WITH lookback AS (SELECT INTERVAL 0 DAY)
SELECT order_id, customer_key, order_status, order_purchased_at, order_month, total_items, order_total_brl,
       order_total_usd, total_paid_usd, is_late_delivery, loaded_in_run
FROM $incrementally_loaded_fact
