-- with: ticket_orders_prepare
SELECT devices, count(*) AS user_count, sum(placed)::BIGINT AS order_count,
       round(10000 * user_count / sum(user_count) OVER ()) / 100 AS user_percent
FROM (
    SELECT if(count(DISTINCT device_type_canonical) = 2, 'both', min(device_type_canonical))
               AS devices,
           count(*) AS placed
    FROM ticket_orders_prepare
    WHERE season = 'autumn' AND device_type_canonical IN ('mobile', 'desktop')
    GROUP BY user_id
)
GROUP BY devices
