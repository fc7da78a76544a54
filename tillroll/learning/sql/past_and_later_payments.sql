SELECT customer_unique_id,
       sum(if(order_date < '2018-06-01', total_paid_usd, 0))::DECIMAL(18, 2) AS past_clv_usd,
       sum(if(order_date BETWEEN '2018-06-01' AND '2018-11-30', total_paid_usd, 0))::DECIMAL(18, 2) AS actual_usd
FROM $attributable_orders
GROUP BY customer_unique_id
HAVING min(order_date) < '2018-06-01'
