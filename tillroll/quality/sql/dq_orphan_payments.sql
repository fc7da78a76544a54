SELECT order_id, count(*) AS orphaned_payment_records
FROM raw_payments AS p
WHERE NOT EXISTS (SELECT 1 FROM raw_orders AS o WHERE o.order_id = p.order_id)
GROUP BY order_id
