WITH updates AS (
    SELECT upper(trim(order_status, ' ')) AS order_status,
           floor((epoch_us(received_at) - epoch_us(changed_at)) / 1e6)::BIGINT AS delay,
           time_bucket(INTERVAL 6 HOUR, changed_at) - to_hours(unnest([0, 6, 12, 18])) AS window_start
    FROM (SELECT DISTINCT * FROM raw_order_updates)
)
SELECT window_start, order_status,
       count(*) AS updates,
       count(*) FILTER (delay > 3600) AS late_updates,
       max(delay) AS max_delay_seconds
FROM updates
WHERE delay <= 259200
GROUP BY ALL
