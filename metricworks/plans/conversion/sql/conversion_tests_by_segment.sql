-- with: enrolment_outcomes, tail_grid
WITH cells AS (
    SELECT ab_test, test_group, device, count(*) AS users, count(*) FILTER (converted) AS converters
    FROM enrolment_outcomes WHERE device IS NOT NULL GROUP BY ALL
),
tests AS (
    SELECT t.*, coalesce(c.users, 0) AS control_users,
           coalesce(c.converters, 0) AS control_converters,
           t.converters / t.users - c.converters / c.users AS lift,
           (t.converters + c.converters) / (t.users + c.users) AS pooled,
           -lift / nullif(sqrt(pooled * (1 - pooled) * (1 / t.users + 1 / c.users)), 0) AS z
    FROM cells t
    LEFT JOIN cells c ON c.ab_test = t.ab_test AND c.device = t.device AND c.test_group = 'A'
    WHERE t.test_group <> 'A'
),
tails AS (SELECT *, (SELECT avg(exp(-z * z * stretch / 2)) / 2 FROM tail_grid) AS tail FROM tests)
SELECT * EXCLUDE (pooled, z, tail), z AS z_statistic, if(z < 0, tail, 1 - tail) AS p_value,
       p_value <= 0.05 AS reject,
       least(converters, users - converters, control_converters, control_users - control_converters)
           > 10 AS sample_ok
FROM tails
