-- with: delivery_period_events
SELECT city_name, date_trunc('month', log_date)::DATE AS month_start,
       count(DISTINCT order_id) AS order_count,
       round(sum(earned), 2)::DECIMAL(18, 2) AS commission_total,
       (round((sum(earned) * 100000)::BIGINT / nullif(1000 * order_count, 0))::BIGINT * 0.01)
           ::DECIMAL(18, 2) AS average_order_value
FROM delivery_period_events
WHERE revenue IS NOT NULL
GROUP BY city_name, month_start
