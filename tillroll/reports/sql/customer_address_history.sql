WITH islands AS (
    SELECT *,
           row_number() OVER (PARTITION BY customer_unique_id ORDER BY order_purchased_at, order_id) AS place,
           place - row_number() OVER (
               PARTITION BY customer_unique_id, customer_city, customer_state, customer_zip_code_prefix
               ORDER BY order_purchased_at, order_id) AS island
    FROM $attributable_orders
), runs AS (
    SELECT customer_unique_id, customer_city, customer_state, customer_zip_code_prefix, island,
           min(place) AS first_place, min(order_purchased_at) AS valid_from, count(*) AS order_count
    FROM islands
    GROUP BY ALL
)
SELECT * EXCLUDE (island, first_place),
       (row_number() OVER history)::INT AS version,
       lead(valid_from) OVER history AS valid_to,
       valid_to IS NULL AS is_current
FROM runs
WINDOW history AS (PARTITION BY customer_unique_id ORDER BY first_place)
