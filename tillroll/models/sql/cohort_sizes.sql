SELECT date_trunc('month', first_transaction_date)::DATE AS cohort_month, count(customer_unique_id) AS cohort_size
FROM $customer_payment_history
WHERE first_transaction_date IS NOT NULL
GROUP BY ALL
