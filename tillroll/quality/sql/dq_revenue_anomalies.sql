SELECT order_date, gross_revenue_usd,
       avg(gross_revenue_usd) OVER () AS mean_revenue,
       stddev_samp(gross_revenue_usd) OVER () AS stddev_revenue,
       if(stddev_revenue > 0, round(abs(gross_revenue_usd - mean_revenue) / stddev_revenue, 2), NULL) AS z_score
FROM $fct_daily_revenue
WHERE order_date IS NOT NULL
QUALIFY z_score > 3
