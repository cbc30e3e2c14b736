-- with: clean_enrolments
WITH arms AS (
    SELECT ab_test, test_group, count(DISTINCT user_id) AS arm_users
    FROM clean_enrolments GROUP BY ALL
),
controls AS (SELECT ab_test, arm_users AS control FROM arms WHERE test_group = 'A'),
cells AS (
    SELECT ab_test, test_group, device, count(*) AS user_count
    FROM clean_enrolments WHERE device IS NOT NULL GROUP BY ALL
)
SELECT ab_test, test_group, device, user_count,
       round(10000 * user_count / sum(user_count) OVER (PARTITION BY ab_test, test_group)) / 100
           AS device_percent,
       arm_users, round(10000 * abs(arm_users - control) / control) / 100 AS size_diff_percent
FROM cells JOIN arms USING (ab_test, test_group) LEFT JOIN controls USING (ab_test)
