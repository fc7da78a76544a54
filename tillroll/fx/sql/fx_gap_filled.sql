WITH quotes AS (
    SELECT * RENAME (rate_date AS quote_date) FROM $stg_exchange_rates WHERE exchange_rate_to_usd IS NOT NULL
), days AS (
    SELECT currency_code,
           unnest(generate_series(min(quote_date), max(quote_date), INTERVAL 1 DAY))::DATE AS rate_date
    FROM quotes
    GROUP BY currency_code
)
SELECT rate_date, days.currency_code, exchange_rate_to_usd, quote_date
FROM days ASOF JOIN quotes ON days.currency_code = quotes.currency_code AND rate_date >= quote_date
