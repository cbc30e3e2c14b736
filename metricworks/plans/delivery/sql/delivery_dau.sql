-- with: delivery_period_events
SELECT city_name, log_date, count(DISTINCT user_id) AS dau
FROM delivery_period_events
WHERE event_name = 'order'
GROUP BY ALL
