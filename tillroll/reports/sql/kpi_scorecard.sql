WITH of_orders AS (
    SELECT sum(transaction_value_usd)::DOUBLE AS tpv_usd,
           100 * sum(processing_fee_usd) / nullif(tpv_usd, 0) AS processing_fee_yield_pct,
           sum(service_revenue_usd)::DOUBLE AS service_revenue_usd,
           avg(days_to_approval) AS avg_days_to_approval,
           avg(days_to_deliver) AS avg_days_to_deliver,
           100 * avg(is_installment_payment::INT) AS installment_rate_pct,
           100 * avg(is_success_int) AS transaction_success_rate_pct
    FROM $fct_payment_operations
), of_persons AS (
    SELECT avg(clv_usd) AS avg_clv_usd,
           sum(clv_usd) / sum(total_transactions) AS atv_usd,
           avg(transaction_success_rate_pct) AS customer_success_rate_pct,
           avg(avg_days_to_approval) AS customer_days_to_approval,
           100 * avg(is_repeat_payer::INT) AS repeat_payer_rate_pct
    FROM $fct_customer_kpis
)
SELECT * FROM of_orders UNPIVOT INCLUDE NULLS (kpi_value FOR kpi IN (COLUMNS(*)))
UNION ALL
SELECT * FROM of_persons UNPIVOT INCLUDE NULLS (kpi_value FOR kpi IN (COLUMNS(*)))
