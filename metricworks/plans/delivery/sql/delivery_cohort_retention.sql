-- with: first_week_visits
SELECT *, round(100 * retained_users / max(retained_users) OVER so_far) / 100 AS retention_rate
FROM (
    SELECT city_name, date_trunc('month', first_date)::DATE AS cohort_month, day_since_install,
           count(DISTINCT user_id) AS retained_users
    FROM first_week_visits
    WHERE day_since_install IS NOT NULL
    GROUP BY ALL
)
WINDOW so_far AS (PARTITION BY city_name, cohort_month ORDER BY day_since_install)
