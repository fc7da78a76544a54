WITH orders AS $fct_orders,
months AS (
    SELECT transaction_month,
           count(order_id) AS transactions,
           ifnull(sum(total_paid_usd), 0)::DECIMAL(18, 2) AS tpv_usd,
           100 * avg(is_delivered::INT) AS success_rate_pct,
           100 * avg(is_failed_transaction::INT) AS failure_rate_pct
    FROM (SELECT unnest(generate_series(min(order_month), max(order_month), INTERVAL 1 MONTH))::DATE
                     AS transaction_month
          FROM orders)
    LEFT JOIN orders ON order_month = transaction_month
    GROUP BY transaction_month
)
SELECT m.*,
       100 * (m.tpv_usd - month_ago.tpv_usd) / nullif(month_ago.tpv_usd, 0) AS mom_growth_pct,
       100 * (m.tpv_usd - year_ago.tpv_usd) / nullif(year_ago.tpv_usd, 0) AS yoy_growth_pct,
       (SELECT sum(tpv_usd)::DECIMAL(18, 2) FROM months
        WHERE transaction_month BETWEEN date_trunc('year', m.transaction_month) AND m.transaction_month)
           AS ytd_tpv_usd
FROM months AS m
LEFT JOIN months AS month_ago ON month_ago.transaction_month = m.transaction_month - INTERVAL 1 MONTH
LEFT JOIN months AS year_ago ON year_ago.transaction_month = m.transaction_month - INTERVAL 1 YEAR
