-- with: ticket_orders_prepare
WITH regions AS (
    SELECT region_name, count(DISTINCT event_id) AS unique_events, count(*) AS total_orders,
           round(10000 * unique_events / sum(unique_events) OVER ()) / 10000 AS event_share,
           round(10000 * total_orders / sum(total_orders) OVER ()) / 10000 AS order_share
    FROM ticket_orders_prepare
    WHERE region_name IS NOT NULL
    GROUP BY region_name
)
SELECT 'orders' AS ranked_by,
       row_number() OVER (ORDER BY total_orders DESC, region_name)::INT AS place, *
FROM regions QUALIFY place <= 10
UNION ALL
SELECT 'events', row_number() OVER (ORDER BY unique_events DESC, region_name)::INT AS place, *
FROM regions QUALIFY place <= 10
