SELECT customer_unique_id,
       sum(if(payment_type = 'CREDIT_CARD', amount, 0))::DECIMAL(18, 2) AS credit_card_brl,
       sum(if(payment_type = 'BOLETO', amount, 0))::DECIMAL(18, 2) AS boleto_brl,
       sum(if(payment_type = 'DEBIT_CARD', amount, 0))::DECIMAL(18, 2) AS debit_card_brl,
       sum(if(payment_type = 'VOUCHER', amount, 0))::DECIMAL(18, 2) AS voucher_brl,
       sum(amount)::DECIMAL(18, 2) AS total_brl,
       (total_brl - credit_card_brl - boleto_brl - debit_card_brl - voucher_brl)::DECIMAL(18, 2) AS other_brl,
       count(*) AS payment_rows,
       count(DISTINCT payment_type) AS types_used
FROM (SELECT *, ifnull(payment_value, 0) AS amount FROM $stg_payments) JOIN $orders_enriched USING (order_id)
WHERE customer_unique_id IS NOT NULL
GROUP BY customer_unique_id
