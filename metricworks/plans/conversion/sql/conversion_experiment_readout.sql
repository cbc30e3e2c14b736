-- with: enrolment_outcomes, tail_grid
WITH test AS (
    SELECT count(DISTINCT user_id) FILTER (test_group = 'A') AS users_a,
           count(DISTINCT user_id) FILTER (test_group = 'B') AS users_b,
           count(DISTINCT user_id) FILTER (test_group = 'A' AND converted) AS converters_a,
           count(DISTINCT user_id) FILTER (test_group = 'B' AND converted) AS converters_b,
           converters_a / nullif(users_a, 0) AS rate_a,
           converters_b / nullif(users_b, 0) AS rate_b,
           (converters_a + converters_b) / nullif(users_a + users_b, 0) AS pooled,
           (rate_a - rate_b) / nullif(sqrt(
               pooled * (1 - pooled) * (users_a + users_b) / nullif(users_a * users_b, 0)
           ), 0) AS z
    FROM enrolment_outcomes
    WHERE ab_test = 'checkout_test'
),
tails AS (SELECT *, (SELECT avg(exp(-z * z * stretch / 2)) / 2 FROM tail_grid) AS tail FROM test)
SELECT * EXCLUDE (pooled, z, tail), z AS z_statistic, if(z < 0, tail, 1 - tail) AS p_value,
       p_value <= 0.05 AS reject, least(users_a, users_b) >= 3762 AS enough_users
FROM tails
