WITH orders AS $attributable_orders,
firsts AS (SELECT DISTINCT ON (customer_unique_id) * FROM orders ORDER BY order_purchased_at, order_id)
SELECT customer_unique_id, order_id AS first_order_id,
       EXISTS (SELECT 1 FROM orders AS later
               WHERE later.customer_unique_id = firsts.customer_unique_id
                 AND later.order_date - firsts.order_date BETWEEN 1 AND 180) AS came_back
FROM firsts
WHERE order_date BETWEEN '2018-01-01' AND '2018-05-31'
