WITH moments AS (
    SELECT unnest(['2018-12-21 12:00:00', '2018-12-22 12:00:00', '2018-12-23 12:00:00']::TIMESTAMP[]) AS as_of,
           (SELECT max(order_purchase_timestamp) FROM raw_orders) AS latest_purchase_at
)
SELECT *,
       (epoch_us(as_of) - epoch_us(latest_purchase_at)) / 3600e6 AS age_hours,
       CASE WHEN age_hours IS NULL OR age_hours > 48 THEN 'error' WHEN age_hours > 24 THEN 'warn' ELSE 'pass' END
           AS status
FROM moments
