SELECT order_id,
       ifnull(sum(payment_value), 0)::DECIMAL(18, 2) AS total_paid_brl,
       len(list_distinct(list(payment_type))) AS payment_method_used,
       max(payment_installments) AS max_installments,
       list(payment_type ORDER BY payment_value DESC NULLS LAST, payment_sequence NULLS LAST,
                                  payment_type NULLS LAST)[1] AS primary_payment_type
FROM $stg_payments
GROUP BY order_id
