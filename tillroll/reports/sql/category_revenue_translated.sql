WITH sales AS (
    SELECT ifnull(p.product_category_name, 'UNKNOWN') AS product_category_name,
           count(*) AS item_rows,
           count(DISTINCT product_id) AS products_sold,
           count(DISTINCT order_id) AS times_ordered,
           ifnull(sum(price), 0)::DECIMAL(18, 2) AS revenue_brl,
           ifnull(sum(freight_value), 0)::DECIMAL(18, 2) AS freight_brl
    FROM raw_order_items LEFT JOIN (SELECT DISTINCT * FROM $stg_products) AS p USING (product_id)
    GROUP BY 1
)
SELECT *,
       (SELECT min(product_category_name_english) FROM product_category_name_translation AS t
        WHERE upper(trim(t.product_category_name, ' ')) = sales.product_category_name) AS category_english
FROM sales
