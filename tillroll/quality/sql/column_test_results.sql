-- Expects the enclosing statement to define the declared `tests` and the tested `cells`.
WITH allowed AS (
    SELECT DISTINCT table_name, column_name, unnest(accepted) AS value, true AS is_allowed FROM tests
), counted AS (
    SELECT table_name, column_name, value, count(*) AS n FROM cells GROUP BY ALL
)
SELECT table_name, column_name, test,
       CASE test WHEN 'unique' THEN count(value) FILTER (n > 1)
                 WHEN 'not_null' THEN ifnull(sum(n) FILTER (value IS NULL), 0)
                 WHEN 'accepted_values' THEN count(value) FILTER (is_allowed IS NULL)
                 ELSE ifnull(sum(n) FILTER (value IS NOT NULL AND is_allowed IS NULL), 0) END::BIGINT AS failures,
       if(failures = 0, 'pass', 'fail') AS status
FROM (SELECT table_name, column_name, unnest(kinds) AS test FROM tests)
LEFT JOIN counted USING (table_name, column_name)
LEFT JOIN allowed USING (table_name, column_name, value)
GROUP BY table_name, column_name, test
