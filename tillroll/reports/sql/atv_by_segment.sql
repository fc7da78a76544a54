SELECT customer_segment, dominant_payment_type,
       count(*) AS customers,
       sum(total_transactions)::BIGINT AS transactions,
       sum(total_payment_volume_usd)::DECIMAL(18, 2) AS tpv_usd,
       tpv_usd / transactions AS atv_usd,
       100 * sum(successful_transactions) / transactions AS success_rate_pct
FROM $customer_payment_history
GROUP BY customer_segment, dominant_payment_type
