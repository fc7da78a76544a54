WITH installments AS (
    SELECT order_month, (100 * payment_value)::BIGINT AS cents, greatest(payment_installments, 1) AS n,
           unnest(range(greatest(payment_installments, 1))) AS k
    FROM $stg_payments JOIN $fct_orders USING (order_id)
    WHERE payment_value IS NOT NULL AND order_month IS NOT NULL AND NOT is_failed_transaction
)
SELECT order_month, (order_month + to_months(k::INT))::DATE AS due_month,
       count(*) AS installments_due,
       (sum(if(k = 0, cents - (n - 1) * (cents // n), cents // n))::BIGINT * 0.01)::DECIMAL(18, 2) AS amount_due_brl
FROM installments
GROUP BY ALL
