WITH states AS (
    SELECT *,
           ifnull(order_approved_at, (SELECT max(changed_at) FROM raw_order_updates))::DATE AS waited_until
    FROM $order_updates_merge
    WHERE origin <> 'kept'
)
SELECT order_id,
       if(order_approved_at IS NULL, 'still_waiting', 'approved_late') AS alert,
       order_purchase_timestamp::DATE + 2 AS deadline_date,
       waited_until - order_purchase_timestamp::DATE AS days_waited
FROM states
WHERE waited_until > deadline_date
  AND (order_approved_at IS NOT NULL
       OR (upper(trim(order_status, ' ')) IN ('CANCELED', 'UNAVAILABLE')) IS NOT TRUE)
