SELECT rate_date, upper(trim(currency_code, ' ')) AS currency_code, max(exchange_rate_to_usd) AS exchange_rate_to_usd
FROM raw_brl_usd_exchange_rate
GROUP BY ALL
