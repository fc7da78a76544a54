WITH checked AS (
    SELECT order_id, source_rows,
           concat_ws(',',
               if(order_status NOT IN ('DELIVERED', 'SHIPPED', 'CANCELED', 'UNAVAILABLE', 'INVOICED', 'PROCESSING',
                                       'CREATED', 'APPROVED'), 'bad_status', NULL),
               if(order_id IN (SELECT order_id FROM $dq_delivered_without_items), 'delivered_without_items', NULL),
               if(order_purchased_at IS NULL, 'missing_purchase_time', NULL),
               if(order_id IN (SELECT order_id FROM $dq_nonpositive_payments), 'nonpositive_payment', NULL),
               if(source_rows > 1, 'repeated_order', NULL),
               if(customer_id IN (SELECT customer_id FROM raw_customers WHERE customer_unique_id IS NOT NULL),
                  NULL, 'unknown_customer')) AS reasons
    FROM (SELECT *, count(*) AS source_rows FROM $stg_orders GROUP BY ALL)
)
SELECT * FROM checked WHERE reasons <> ''
