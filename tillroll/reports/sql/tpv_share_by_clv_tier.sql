SELECT clv_percentile_tier,
       count(*) AS customers,
       sum(clv_usd)::DECIMAL(18, 2) AS tpv_usd,
       min(clv_usd) AS min_clv_usd,
       100 * count(*) / sum(count(*)) OVER () AS customer_share_pct,
       100 * sum(clv_usd) / nullif(sum(sum(clv_usd)) OVER (), 0) AS tpv_share_pct
FROM $fct_customer_kpis
GROUP BY clv_percentile_tier
