SELECT if(grouping(customer_state) = 1, 'all', 'state') AS scope, customer_state,
       count(*) AS customers,
       quantile_cont(clv, 0.25) AS clv_p25,
       quantile_cont(clv, 0.5) AS clv_p50,
       quantile_cont(clv, 0.75) AS clv_p75,
       quantile_cont(clv, 0.9) AS clv_p90,
       avg(clv) AS clv_avg
FROM (SELECT customer_state, total_payment_volume_usd::DOUBLE AS clv FROM $customer_payment_history)
GROUP BY ROLLUP (customer_state)
HAVING count(*) > 0
