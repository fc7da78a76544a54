SELECT primary_payment_type,
       count(*) AS transactions,
       count(*) FILTER (days_to_approval > 2) AS breached,
       100 * breached / transactions AS breach_rate_pct,
       100 * transactions / (SELECT count(DISTINCT order_id) FROM raw_orders) AS transaction_share_pct,
       avg(days_to_approval) AS avg_days_to_approval
FROM $orders_enriched
GROUP BY primary_payment_type
