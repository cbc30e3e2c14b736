-- with: clean_enrolments
WITH tests AS (
    SELECT ab_test, count(*) AS arm_count, min(n) AS smallest_arm, max(n) AS largest_arm,
           if(arm_count > 1, sum(pow(n - even, 2) / nullif(even, 0)), NULL) AS chi_square
    FROM (
        SELECT ab_test, count(DISTINCT user_id) AS n, avg(n) OVER (PARTITION BY ab_test) AS even
        FROM (SELECT DISTINCT ab_test, test_group FROM ab_participants)
        LEFT JOIN clean_enrolments USING (ab_test, test_group)
        GROUP BY ab_test, test_group
    )
    GROUP BY ab_test
)
SELECT *,
       -- The power series of the lower incomplete gamma function.
       CASE WHEN chi_square = 0 THEN 1 ELSE 1 - list_sum([
           exp(k / 2 * ln(chi_square / 2) - chi_square / 2 - lgamma(k / 2 + 1))
           FOR k IN range(arm_count - 1, arm_count + 400 + 2 * chi_square::BIGINT, 2)
       ]) END AS p_value,
       p_value <= 0.001 AS is_mismatched
FROM tests
