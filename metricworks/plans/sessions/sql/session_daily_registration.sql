SELECT session_date, count(DISTINCT user_id) AS unique_users,
       count(DISTINCT user_id) FILTER (registration_flag = 1) AS registered_users,
       registered_users / unique_users AS registered_share
FROM app_sessions
WHERE test_group IS NULL
GROUP BY session_date
