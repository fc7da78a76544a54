WITH days AS (
    SELECT order_date, gross_revenue_usd FROM $fct_daily_revenue WHERE order_date IS NOT NULL
), baselines AS (
    SELECT days.*,
           count(earlier.order_date) AS baseline_days,
           avg(earlier.gross_revenue_usd) AS mean_revenue,
           stddev_samp(earlier.gross_revenue_usd) AS stddev_revenue
    FROM days LEFT JOIN days AS earlier ON days.order_date - earlier.order_date BETWEEN 1 AND 30
    GROUP BY ALL
), scored AS (
    SELECT *,
           if(stddev_revenue > 0, round(abs(gross_revenue_usd - mean_revenue) / stddev_revenue, 2), NULL) AS z_score,
           EXISTS (SELECT 1 FROM promo_calendar WHERE order_date BETWEEN start_date AND end_date) AS is_known_event
    FROM baselines
)
SELECT *, (z_score > 3 AND NOT is_known_event) IS TRUE AS is_alert FROM scored
