-- with: single_device_orders
SELECT 'orders_per_user' AS metric, device, count(*)::DOUBLE AS x
FROM single_device_orders GROUP BY user_id, device
UNION ALL
SELECT 'mean_days_between', device, avg(days_since_prev)
FROM single_device_orders GROUP BY user_id, device
