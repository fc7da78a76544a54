SELECT order_month, primary_payment_type,
       count(*) AS transactions,
       count(*) FILTER (max_installments > 1) AS installment_transactions,
       100 * installment_transactions / transactions AS installment_rate_pct,
       avg(max_installments) AS avg_installments,
       sum(if(max_installments > 1, total_paid_brl, 0))::DECIMAL(18, 2) AS installment_volume_brl
FROM $fct_orders
GROUP BY order_month, primary_payment_type
