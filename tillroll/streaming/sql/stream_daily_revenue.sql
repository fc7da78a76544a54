SELECT order_date, total_orders, total_items_sold, gross_revenue_brl, gross_revenue_usd,
       processing_fee_revenue_usd, service_revenue_usd
FROM $fct_daily_revenue
