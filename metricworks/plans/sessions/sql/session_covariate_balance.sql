-- with: first_day_sessions
WITH periods AS (
    SELECT 'whole_test' AS period, * FROM app_sessions WHERE test_group IN ('A', 'B')
    UNION ALL
    SELECT 'first_day', * FROM first_day_sessions
)
SELECT period, covariate, test_group, segment, count(DISTINCT user_id) AS user_count,
       round(10000 * user_count / sum(user_count) OVER (PARTITION BY period, covariate, test_group))
           / 100 AS user_percent
FROM (
    SELECT *, unnest(['device', 'region']) AS covariate, unnest([device, region]) AS segment
    FROM periods
)
WHERE segment IS NOT NULL
GROUP BY period, covariate, test_group, segment
