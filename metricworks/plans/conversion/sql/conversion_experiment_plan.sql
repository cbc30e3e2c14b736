-- with: enrolment_outcomes, detectable_shift
WITH experiments AS (
    SELECT ab_test, avg(converted::INT) FILTER (test_group = 'A') AS control_rate,
           min(arm_users) AS smallest_arm, (FROM detectable_shift) AS shift
    FROM (
        SELECT *, count(user_id) OVER (PARTITION BY ab_test, test_group) AS arm_users
        FROM (SELECT DISTINCT ab_test, test_group FROM ab_participants)
        LEFT JOIN (SELECT DISTINCT * EXCLUDE (device) FROM enrolment_outcomes)
            USING (ab_test, test_group)
    )
    GROUP BY ab_test
)
SELECT * EXCLUDE (shift),
       CASE WHEN control_rate + 0.03 <= 1 THEN ceil(2 * pow(
           shift / (2 * asin(sqrt(control_rate + 0.03)) - 2 * asin(sqrt(control_rate))), 2
       ))::BIGINT END AS needed_per_arm,
       smallest_arm >= needed_per_arm AS enough_users
FROM experiments
