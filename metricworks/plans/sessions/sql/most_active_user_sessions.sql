SELECT * EXCLUDE (test_group)
FROM app_sessions
WHERE test_group IS NULL AND user_id = (
    SELECT user_id
    FROM app_sessions
    WHERE test_group IS NULL
    GROUP BY user_id
    ORDER BY count(DISTINCT session_id) DESC, user_id
    LIMIT 1
)
