WITH winners AS (
    SELECT DISTINCT ON (order_id) * EXCLUDE (changed_at, received_at)
    FROM raw_order_updates
    ORDER BY changed_at DESC, update_id DESC
)
SELECT *, if(order_id IN (SELECT order_id FROM raw_orders), 'updated', 'inserted') AS origin FROM winners
UNION ALL BY NAME
SELECT DISTINCT *, 'kept' AS origin FROM raw_orders ANTI JOIN winners USING (order_id)
