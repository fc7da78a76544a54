WITH quotes AS (
    SELECT DISTINCT ON (rate_date, currency_code) rate_date, upper(trim(base, ' ')) AS currency_code, rate
    FROM $fx_quotes
    ORDER BY fetched_at DESC, response_id DESC
)
SELECT rate_date, currency_code,
       ifnull(rate, stored.exchange_rate_to_usd) AS exchange_rate_to_usd,
       stored.exchange_rate_to_usd AS previous_rate,
       CASE WHEN stored.rate_date IS NULL THEN 'inserted'
            WHEN rate IS NOT NULL AND rate IS DISTINCT FROM stored.exchange_rate_to_usd THEN 'updated'
            ELSE 'unchanged' END AS change
FROM $stg_exchange_rates AS stored FULL JOIN quotes USING (rate_date, currency_code)
