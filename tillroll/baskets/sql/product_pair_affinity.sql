WITH baskets AS (
    SELECT order_id, product_id, count(*) OVER (PARTITION BY product_id) AS orders
    FROM (SELECT DISTINCT order_id, product_id FROM raw_order_items WHERE order_id || product_id IS NOT NULL)
), pairs AS (
    SELECT a.product_id AS product_a, b.product_id AS product_b, a.orders AS orders_a, b.orders AS orders_b,
           count(*) AS orders_together
    FROM baskets AS a JOIN baskets AS b ON a.order_id = b.order_id AND a.product_id < b.product_id
    GROUP BY ALL
)
SELECT *,
       orders_together / orders_a AS confidence_a_to_b,
       orders_together / orders_b AS confidence_b_to_a,
       orders_together * (SELECT count(DISTINCT order_id) FROM baskets) / (orders_a * orders_b) AS lift
FROM pairs
WHERE orders_together >= 2
