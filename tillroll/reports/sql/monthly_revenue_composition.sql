SELECT order_month AS transaction_month,
       sum(total_item_price_usd)::DECIMAL(18, 2) AS service_revenue_usd,
       sum(total_freight_usd)::DECIMAL(18, 2) AS processing_fee_usd,
       (service_revenue_usd + processing_fee_usd)::DECIMAL(18, 2) AS gross_revenue_usd,
       sum(total_paid_usd)::DECIMAL(18, 2) AS tpv_usd,
       100 * processing_fee_usd / nullif(tpv_usd, 0) AS fee_yield_pct,
       sum(if(is_failed_transaction, total_item_price_usd + total_freight_usd, 0))::DECIMAL(18, 2)
           AS failed_revenue_usd
FROM $fct_orders
GROUP BY order_month
