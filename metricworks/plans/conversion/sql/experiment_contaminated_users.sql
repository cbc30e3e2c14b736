SELECT user_id, count(*) AS test_count, max(arms) AS max_arms,
       CASE WHEN max_arms = 1 THEN 'several_tests'
            WHEN test_count = 1 THEN 'several_arms'
            ELSE 'both' END AS reason
FROM (SELECT user_id, ab_test, count(DISTINCT test_group) AS arms FROM ab_participants GROUP BY ALL)
GROUP BY user_id
HAVING sum(arms) > 1
