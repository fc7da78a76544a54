-- The order fact rebuilt in full, with the merged orders standing in for the extract.
WITH merged AS $order_updates_merge
SELECT * FROM (WITH raw_orders AS (SELECT * EXCLUDE (update_id, origin) FROM merged) SELECT * FROM $fct_orders)
