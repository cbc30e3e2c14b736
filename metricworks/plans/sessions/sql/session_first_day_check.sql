-- with: first_day_sessions
SELECT session_date AS first_day,
       count(DISTINCT user_id) FILTER (test_group = 'A') AS users_a,
       count(DISTINCT user_id) FILTER (test_group = 'B') AS users_b,
       users_a + users_b - count(DISTINCT user_id) AS users_in_both,
       round(10000 * abs(users_a - users_b) / nullif(users_a, 0)) / 100 AS size_diff_percent,
       count(*) FILTER (copies > 1) AS repeated_session_rows
FROM (SELECT *, count(*) OVER (PARTITION BY user_id, session_id) AS copies FROM first_day_sessions)
GROUP BY session_date
