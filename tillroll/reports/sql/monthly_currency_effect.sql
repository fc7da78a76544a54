WITH months AS (
    SELECT date_trunc('month', order_purchased_at)::DATE AS transaction_month,
           sum(total_paid_brl)::DECIMAL(18, 2) AS tpv_brl,
           sum(total_paid_usd)::DECIMAL(18, 2) AS tpv_usd,
           sum(total_paid_usd)::DOUBLE / nullif(sum(total_paid_brl), 0)::DOUBLE AS effective_rate
    FROM $orders_enriched
    WHERE has_fx_rate
    GROUP BY ALL
)
SELECT own.*,
       (own.tpv_usd - earlier.tpv_usd)::DECIMAL(18, 2) AS change_usd,
       (own.tpv_brl - earlier.tpv_brl) * earlier.effective_rate AS volume_effect_usd,
       own.tpv_usd - own.tpv_brl * earlier.effective_rate AS currency_effect_usd
FROM months AS own
LEFT JOIN months AS earlier ON earlier.transaction_month + INTERVAL 1 MONTH = own.transaction_month
