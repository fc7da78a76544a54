SELECT p.*,
       md5(p.product_id) AS product_key,
       round(product_length_cm * product_height_cm * product_width_cm, 2) AS product_volume_cm3,
       count(DISTINCT order_id) AS times_ordered,
       ifnull(sum(price), 0)::DECIMAL(18, 2) AS total_revenue
FROM (SELECT DISTINCT * FROM $stg_products) AS p LEFT JOIN raw_order_items USING (product_id)
GROUP BY ALL
