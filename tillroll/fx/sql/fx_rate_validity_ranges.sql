WITH islands AS (
    SELECT *,
           row_number() OVER (PARTITION BY currency_code ORDER BY rate_date)
           - row_number() OVER (PARTITION BY currency_code, exchange_rate_to_usd ORDER BY rate_date) AS island
    FROM $stg_exchange_rates
    WHERE exchange_rate_to_usd IS NOT NULL
)
SELECT currency_code, exchange_rate_to_usd,
       min(rate_date) AS valid_from,
       lead(min(rate_date)) OVER (PARTITION BY currency_code ORDER BY min(rate_date)) - 1 AS valid_to,
       count(*) AS quoted_days
FROM islands
GROUP BY currency_code, exchange_rate_to_usd, island
