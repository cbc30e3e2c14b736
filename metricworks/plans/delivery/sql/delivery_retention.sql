-- with: first_week_visits
SELECT city_name, day_since_install, count(DISTINCT user_id) AS retained_users,
       round(100 * retained_users / max(newcomers)) / 100 AS retention_rate
FROM (
    SELECT *, count(DISTINCT user_id) OVER (PARTITION BY city_name) AS newcomers
    FROM first_week_visits
)
WHERE day_since_install IS NOT NULL
GROUP BY city_name, day_since_install
