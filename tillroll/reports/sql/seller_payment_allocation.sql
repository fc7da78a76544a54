WITH sellers AS (
    SELECT order_id, seller_id, (100 * total_paid_brl)::HUGEINT AS paid,
           ifnull(sum(price + freight_value), 0)::DECIMAL(18, 2) AS item_total_brl
    FROM $orders_enriched LEFT JOIN raw_order_items USING (order_id)
    GROUP BY ALL
), weighed AS (
    SELECT *, if(max(item_total_brl) OVER (PARTITION BY order_id) > 0, greatest(100 * item_total_brl, 0), 1)::HUGEINT
                  AS weight
    FROM sellers
), shares AS (
    SELECT *,
           (abs(paid) * weight) // sum(weight) OVER (PARTITION BY order_id) AS cents,
           (abs(paid) * weight) % sum(weight) OVER (PARTITION BY order_id) AS remainder
    FROM weighed
), settled AS (
    SELECT *,
           row_number() OVER (PARTITION BY order_id ORDER BY remainder DESC, seller_id NULLS LAST)
           <= abs(paid) - sum(cents) OVER (PARTITION BY order_id) AS gets_one_more
    FROM shares
)
SELECT order_id, seller_id, item_total_brl,
       ((sign(paid) * (cents + gets_one_more::INT))::BIGINT * 0.01)::DECIMAL(18, 2) AS allocated_brl
FROM settled
