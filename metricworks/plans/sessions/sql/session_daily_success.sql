SELECT session_date, count(*) AS sessions, count(*) FILTER (page_counter >= 4) AS good_sessions,
       good_sessions / sessions AS success_rate, avg(success_rate) OVER () AS mean_success_rate
FROM app_sessions
WHERE test_group IS NULL
GROUP BY session_date
