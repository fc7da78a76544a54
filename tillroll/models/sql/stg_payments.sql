SELECT order_id, payment_value,
       payment_sequential AS payment_sequence,
       upper(trim(payment_type, ' ')) AS payment_type,
       ifnull(payment_installments, 0) AS payment_installments
FROM raw_payments
