WITH paid AS (
    SELECT customer_unique_id, payment_type, sum(payment_value) AS amount
    FROM $stg_payments JOIN $orders_enriched USING (order_id)
    WHERE customer_unique_id IS NOT NULL
    GROUP BY ALL
)
SELECT customer_unique_id,
       list(payment_type ORDER BY amount DESC NULLS LAST, payment_type NULLS LAST)[1] AS dominant_payment_type
FROM paid
GROUP BY ALL
