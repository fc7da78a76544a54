WITH quotes AS (
    SELECT DISTINCT ON (rate_date) rate_date AS quote_date, rate
    FROM $fx_quotes
    WHERE base = 'BRL' AND rate_date BETWEEN DATE '2016-09-01' AND DATE '2018-12-31'
    ORDER BY fetched_at DESC, response_id DESC
), days AS (
    SELECT day::DATE AS rate_date,
           ifnull((SELECT max(quote_date) FROM quotes WHERE quote_date <= day),
                  (SELECT min(quote_date) FROM quotes)) AS quote_date
    FROM generate_series(DATE '2016-09-01', DATE '2018-12-31', INTERVAL 1 DAY) AS calendar(day)
)
SELECT rate_date, 'BRL' AS currency_code, rate AS exchange_rate_to_usd, quote_date
FROM days JOIN quotes USING (quote_date)
