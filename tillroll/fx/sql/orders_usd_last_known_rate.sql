WITH rates AS (
    SELECT * FROM $stg_exchange_rates WHERE currency_code = 'BRL' AND exchange_rate_to_usd IS NOT NULL
), dated AS (
    SELECT order_id, total_paid_brl, order_date,
           if(order_date IS NULL, NULL,
              ifnull((SELECT max(rate_date) FROM rates WHERE rate_date <= order_date),
                     (SELECT min(rate_date) FROM rates))) AS rate_date
    FROM $fct_orders
)
SELECT order_id, total_paid_brl, rate_date, exchange_rate_to_usd,
       round(total_paid_brl::DECIMAL(28, 2) * exchange_rate_to_usd, 2)::DECIMAL(18, 2) AS total_paid_usd,
       if(rate_date <> order_date, total_paid_usd, 0) AS recovered_usd
FROM dated LEFT JOIN rates USING (rate_date)
