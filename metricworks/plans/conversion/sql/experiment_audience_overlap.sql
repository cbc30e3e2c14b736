WITH audiences AS (
    SELECT ab_test, list(DISTINCT user_id) AS users FROM ab_participants GROUP BY ALL
)
SELECT left_test, right_test, left_size - shared_users AS left_only, shared_users,
       right_size - shared_users AS right_only, shared_users / left_size AS left_share,
       shared_users / right_size AS right_share
FROM (
    SELECT l.ab_test AS left_test, r.ab_test AS right_test, len(l.users) AS left_size,
           len(r.users) AS right_size, len(list_intersect(l.users, r.users)) AS shared_users
    FROM audiences l JOIN audiences r ON l.ab_test < r.ab_test
)
