SELECT transaction_month,
       row_number() OVER (PARTITION BY transaction_month ORDER BY transaction_value_usd DESC, order_id)::INT
           AS value_rank,
       order_id, customer_unique_id, primary_payment_type, transaction_value_usd, monthly_tpv_usd,
       100 * transaction_value_usd / nullif(monthly_tpv_usd, 0) AS share_pct
FROM $fct_payment_operations
WHERE transaction_month IS NOT NULL
QUALIFY value_rank <= 10
