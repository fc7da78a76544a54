SELECT *, order_purchased_at::DATE AS order_date, date_trunc('month', order_purchased_at)::DATE AS order_month
FROM $orders_enriched
WHERE customer_unique_id IS NOT NULL AND order_purchased_at IS NOT NULL
