SELECT date_trunc('month', order_purchased_at)::DATE AS transaction_month,
       sum(total_paid_usd)::DECIMAL(18, 2) AS monthly_tpv_usd,
       count(*) AS monthly_transaction_count,
       round((100 * avg(is_delivered::INT))::DECIMAL(18, 10), 2) AS monthly_success_rate_pct
FROM $orders_enriched
WHERE order_purchased_at IS NOT NULL
GROUP BY ALL
