SELECT *
FROM app_sessions
WHERE test_group IN ('A', 'B')
QUALIFY session_date = min(session_date) OVER ()
