SELECT response_id, fetched_at, http_status,
       CASE WHEN http_status IS NULL THEN 'no_answer'
            WHEN http_status <> 200 THEN 'http_error'
            WHEN json_type(content) IS DISTINCT FROM 'OBJECT' THEN 'unreadable_body'
            WHEN json_type(content, '/base') IS DISTINCT FROM 'VARCHAR' THEN 'no_base_currency'
            WHEN NOT EXISTS (
                SELECT 1 FROM json_each(content, '$.rates') AS quote
                WHERE regexp_full_match(quote.key, '\d{4}-\d\d-\d\d') AND try_cast(quote.key AS DATE) IS NOT NULL
                  AND json_type(quote.value, '/USD') IN ('UBIGINT', 'BIGINT', 'DOUBLE')
                  AND try_cast(quote.value ->> '/USD' AS DECIMAL(9, 5)) IS NOT NULL
            ) THEN 'no_quotes' END AS problem
FROM (SELECT *, if(json_valid(body), body, NULL)::JSON AS content FROM fx_rate_responses)
WHERE problem IS NOT NULL
