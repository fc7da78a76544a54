SELECT product_id, count(*) AS item_rows, coalesce(sum(price), 0)::DECIMAL(18, 2) AS revenue_brl
FROM raw_order_items AS item
WHERE NOT EXISTS (SELECT 1 FROM raw_products AS product WHERE product.product_id = item.product_id)
GROUP BY product_id
