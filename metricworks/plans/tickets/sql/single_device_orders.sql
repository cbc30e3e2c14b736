-- with: ticket_orders_prepare
SELECT *, device_type_canonical AS device
FROM ticket_orders_prepare
WHERE season = 'autumn' AND device IN ('mobile', 'desktop')
QUALIFY count(DISTINCT device) OVER (PARTITION BY user_id) = 1
