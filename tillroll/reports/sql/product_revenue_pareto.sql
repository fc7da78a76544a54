SELECT product_id, total_revenue,
       row_number() OVER ranking AS revenue_rank,
       (sum(total_revenue) OVER ranking)::DECIMAL(18, 2) AS cumulative_revenue,
       100 * cumulative_revenue / nullif(sum(total_revenue) OVER (), 0) AS cumulative_share_pct
FROM $dim_products
WINDOW ranking AS (ORDER BY total_revenue DESC, product_id)
