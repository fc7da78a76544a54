WITH persons AS (
    SELECT DISTINCT ON (customer_unique_id) * EXCLUDE (customer_id) FROM $stg_customers ORDER BY customer_id
), measured AS (
    SELECT persons.*,
           count(o.order_id) AS total_transactions,
           ifnull(sum(o.order_total_usd), 0)::DECIMAL(18, 2) AS lifetime_value_usd,
           ifnull(avg(o.order_total_usd), 0) AS avg_transaction_value_usd,
           ifnull(avg(o.days_to_deliver), 0) AS avg_delivery_days,
           ifnull(avg(o.days_to_approval), 0) AS avg_approval_days,
           count(*) FILTER (o.is_installment_payment) AS installment_transaction_count,
           count(*) FILTER (o.is_failed_transaction) AS failed_transaction_count,
           min(o.order_purchased_at) AS first_transaction_at,
           max(o.order_purchased_at) AS last_transaction_at
    FROM persons LEFT JOIN $orders_enriched AS o USING (customer_unique_id)
    GROUP BY ALL
)
SELECT *,
       md5(ifnull(customer_unique_id, '_null_')) AS customer_key,
       DATE '2019-01-01' - first_transaction_at::DATE AS customer_tenure_days,
       CASE WHEN total_transactions >= 10 AND lifetime_value_usd >= 1000 THEN 'VIP'
            WHEN total_transactions >= 5 AND lifetime_value_usd >= 500 THEN 'LOYAL'
            ELSE if(total_transactions > 0, 'ACTIVE', 'PROSPECT') END AS customer_segment
FROM measured
