WITH lookback AS (SELECT INTERVAL 0 DAY)
SELECT fresh.order_id,
       if(stored.order_id IS NULL, 'missing', 'stale') AS drift,
       if(stored.order_id IS NULL, NULL, concat_ws(',',
           if(stored.customer_key IS DISTINCT FROM fresh.customer_key, 'customer_key', NULL),
           if(stored.days_to_approval IS DISTINCT FROM fresh.days_to_approval, 'days_to_approval', NULL),
           if(stored.days_to_deliver IS DISTINCT FROM fresh.days_to_deliver, 'days_to_deliver', NULL),
           if(stored.is_late_delivery IS DISTINCT FROM fresh.is_late_delivery, 'is_late_delivery', NULL),
           if(stored.order_purchased_at IS DISTINCT FROM fresh.order_purchased_at, 'order_purchased_at', NULL),
           if(stored.order_status IS DISTINCT FROM fresh.order_status, 'order_status', NULL),
           if(stored.order_total_usd IS DISTINCT FROM fresh.order_total_usd, 'order_total_usd', NULL),
           if(stored.total_paid_usd IS DISTINCT FROM fresh.total_paid_usd, 'total_paid_usd', NULL)))
           AS changed_columns,
       stored.order_status AS stored_status,
       fresh.order_status AS fresh_status,
       (fresh.total_paid_usd - ifnull(stored.total_paid_usd, 0))::DECIMAL(18, 2) AS paid_difference_usd
FROM $current_order_fact AS fresh LEFT JOIN $incrementally_loaded_fact AS stored ON stored.order_id = fresh.order_id
WHERE changed_columns IS DISTINCT FROM ''
