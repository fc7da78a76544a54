WITH states AS (
    SELECT DISTINCT order_id, changed_at, update_id, upper(trim(order_status, ' ')) AS status FROM raw_order_updates
),
arrivals AS (
    SELECT * FROM states
    WINDOW in_sequence AS (PARTITION BY order_id ORDER BY changed_at, update_id)
    QUALIFY row_number() OVER in_sequence = 1 OR status IS DISTINCT FROM lag(status) OVER in_sequence
),
steps AS (
    SELECT lag(status) OVER in_sequence AS from_status, status AS to_status,
           (epoch_us(changed_at) - epoch_us(lag(changed_at) OVER in_sequence)) / 3600e6 AS hours
    FROM arrivals
    WINDOW in_sequence AS (PARTITION BY order_id ORDER BY changed_at, update_id)
)
SELECT from_status, to_status, count(*) AS transitions, avg(hours) AS avg_hours, max(hours) AS max_hours
FROM steps
WHERE hours IS NOT NULL
GROUP BY from_status, to_status
