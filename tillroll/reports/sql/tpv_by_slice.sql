SELECT ['state+type+month', 'state+type', 'state+month', 'state', 'type+month', 'type', 'month', 'all']
           [1 + grouping(customer_state, primary_payment_type, transaction_month)] AS slice,
       customer_state, primary_payment_type, transaction_month,
       count(*) AS transactions,
       sum(transaction_value_usd)::DECIMAL(18, 2) AS tpv_usd,
       sum(transaction_value_brl)::DECIMAL(18, 2) AS tpv_brl
FROM $fct_payment_operations
GROUP BY CUBE (customer_state, primary_payment_type, transaction_month)
HAVING count(*) > 0
