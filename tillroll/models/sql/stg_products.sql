SELECT product_id,
       ifnull(upper(trim(product_category_name, ' ')), 'UNKNOWN') AS product_category_name,
       ifnull(product_weight_g, 0) AS product_weight_grams,
       ifnull(product_length_cm, 0) AS product_length_cm,
       ifnull(product_height_cm, 0) AS product_height_cm,
       ifnull(product_width_cm, 0) AS product_width_cm
FROM raw_products
