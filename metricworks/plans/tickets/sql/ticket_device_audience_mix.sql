-- with: ticket_orders_prepare, single_device_orders
WITH segments AS (
    SELECT DISTINCT unnest(['event_type_main', 'age_limit']) AS dimension,
                    unnest([event_type_main, age_limit::VARCHAR]) AS segment
    FROM ticket_orders_prepare
),
choices AS (
    SELECT DISTINCT user_id, device, unnest(['event_type_main', 'age_limit']) AS dimension,
                    unnest([event_type_main, age_limit::VARCHAR]) AS segment
    FROM single_device_orders
)
SELECT device, dimension, segment, count(user_id) AS user_count,
       round(10000 * user_count
             / nullif(sum(user_count) OVER (PARTITION BY device, dimension), 0)) / 100
           AS user_percent
FROM (SELECT unnest(['mobile', 'desktop']) AS device, * FROM segments WHERE segment IS NOT NULL)
LEFT JOIN choices USING (device, dimension, segment)
GROUP BY device, dimension, segment
