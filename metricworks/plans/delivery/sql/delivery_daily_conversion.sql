-- with: delivery_period_events
SELECT city_name, log_date, count(DISTINCT user_id) AS visitors,
       count(DISTINCT user_id) FILTER (event_name = 'order') AS buyers,
       round(100 * buyers / nullif(visitors, 0)) / 100 AS conversion_rate
FROM delivery_period_events
GROUP BY city_name, log_date
