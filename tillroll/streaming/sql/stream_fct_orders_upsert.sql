SELECT order_id, update_id, customer_key, order_status, primary_payment_type, order_date, order_total_usd,
       total_paid_usd, days_to_approval, days_to_deliver, is_delivered, is_failed_transaction, is_late_delivery
FROM $current_order_fact JOIN (SELECT order_id, update_id FROM $order_updates_merge) USING (order_id)
