SELECT customer_unique_id, total_transactions, installment_transaction_count, clv_usd, last_transaction_date,
       installment_rate_pct, payment_risk_tier
FROM $fct_customer_kpis
WHERE customer_unique_id IS NOT NULL
