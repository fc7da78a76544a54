SELECT if(grouping(customer_state) = 1, 'all', 'state') AS scope, customer_state,
       count(*) AS customers,
       count(*) FILTER (total_transactions > 1) AS repeat_payers,
       100 * repeat_payers / customers AS repeat_rate_pct,
       avg(customer_tenure_days) FILTER (total_transactions > 1) AS avg_repeat_tenure_days
FROM $customer_payment_history
GROUP BY ROLLUP (customer_state)
HAVING count(*) > 0
