-- with: first_week_visits
SELECT city_name, cohort_week, day_since_install, count(DISTINCT user_id) AS retained_users,
       round(100 * retained_users / max(newcomers)) / 100 AS retention_rate
FROM (
    SELECT *, date_trunc('week', first_date)::DATE AS cohort_week,
           count(DISTINCT user_id) OVER (PARTITION BY city_name, cohort_week) AS newcomers
    FROM first_week_visits
    WHERE first_date <= DATE '2021-06-23'
)
WHERE day_since_install IS NOT NULL
GROUP BY city_name, cohort_week, day_since_install
