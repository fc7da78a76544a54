SELECT * EXCLUDE (payment_sequence, payment_installments)
FROM $stg_payments
WHERE NOT (payment_value > 0 OR payment_type IN ('VOUCHER', 'NOT_DEFINED'))
