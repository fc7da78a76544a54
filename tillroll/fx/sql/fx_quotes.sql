WITH bodies AS (
    SELECT response_id, fetched_at, if(json_valid(body), body, NULL)::JSON AS body
    FROM fx_rate_responses
    WHERE http_status = 200
), days AS (
    SELECT *, unnest(json_keys(body, '/rates')) AS day FROM bodies WHERE json_type(body, '/base') = 'VARCHAR'
), quotes AS (
    SELECT *, json_extract(body, '/rates/' || day || '/USD') AS usd FROM days
)
SELECT response_id, fetched_at, body ->> 'base' AS base,
       TRY_CAST(day AS DATE) AS rate_date,
       TRY_CAST(usd::VARCHAR AS DECIMAL(9, 5)) AS rate
FROM quotes
WHERE json_type(usd) IN ('DOUBLE', 'BIGINT', 'UBIGINT')
  AND regexp_full_match(day, '\d{4}-\d\d-\d\d')
  AND TRY_CAST(day AS DATE) IS NOT NULL
