WITH orders AS $attributable_orders,
followed AS (
    SELECT customer_unique_id AS person,
           unnest(generate_series(min(order_month), (SELECT max(order_month) FROM orders), INTERVAL 1 MONTH))::DATE
               AS snapshot_month
    FROM orders
    GROUP BY customer_unique_id
), standing AS (
    SELECT person, snapshot_month, ifnull(sum(total_paid_usd), 0) AS paid,
           sum(paid) OVER (PARTITION BY person ORDER BY snapshot_month) AS so_far,
           if(so_far >= 500, 'High Value', if(so_far >= 100, 'Mid Value', 'Low Value')) AS to_segment
    FROM followed LEFT JOIN orders ON customer_unique_id = person AND order_month = snapshot_month
    GROUP BY person, snapshot_month
)
SELECT snapshot_month, from_segment, to_segment, count(*) AS customers, sum(paid)::DECIMAL(18, 2) AS month_tpv_usd
FROM (SELECT *, lag(to_segment, 1, 'New') OVER (PARTITION BY person ORDER BY snapshot_month) AS from_segment
      FROM standing)
GROUP BY ALL
