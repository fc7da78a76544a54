SELECT payment_risk_tier,
       count(*) AS customers,
       sum(total_transactions)::BIGINT AS transactions,
       sum(clv_usd)::DECIMAL(18, 2) AS total_clv_usd,
       avg(clv_usd) AS avg_clv_usd
FROM $fct_customer_kpis
GROUP BY payment_risk_tier
