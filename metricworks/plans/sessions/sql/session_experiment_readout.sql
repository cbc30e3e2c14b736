-- with: tail_grid
WITH test AS (
    SELECT count(*) FILTER (test_group = 'A') AS sessions_a,
           count(*) FILTER (test_group = 'B') AS sessions_b,
           count(*) FILTER (test_group = 'A' AND page_counter >= 4) AS successes_a,
           count(*) FILTER (test_group = 'B' AND page_counter >= 4) AS successes_b,
           successes_b / nullif(sessions_b, 0) - successes_a / nullif(sessions_a, 0) AS lift,
           (successes_a + successes_b) / nullif(sessions_a + sessions_b, 0) AS pooled,
           -lift / nullif(sqrt(
               pooled * (1 - pooled) * (1 / nullif(sessions_a, 0) + 1 / nullif(sessions_b, 0))
           ), 0) AS z
    FROM app_sessions
),
days AS (
    SELECT if(test_group = 'A', count(DISTINCT session_id), NULL) AS a,
           if(test_group = 'B', count(DISTINCT session_id), NULL) AS b
    FROM app_sessions
    GROUP BY test_group, session_date
),
guardrail AS (
    SELECT var_samp(a) / count(a) AS error_a, var_samp(b) / count(b) AS error_b,
           (avg(a) - avg(b)) / nullif(sqrt(error_a + error_b), 0) AS t,
           pow(error_a + error_b, 2)
               / nullif(pow(error_a, 2) / (count(a) - 1) + pow(error_b, 2) / (count(b) - 1), 0)
               AS df
    FROM days
),
tails AS (
    SELECT *, (SELECT avg(exp(-z * z * stretch / 2)) / 2 FROM tail_grid) AS tail,
           (SELECT avg(pow(1 + t * t * stretch / df, -df / 2)) FROM tail_grid) AS guardrail_p
    FROM test POSITIONAL JOIN guardrail
)
SELECT sessions_a, sessions_b, successes_a, successes_b, lift,
       least(successes_a, successes_b, sessions_a - successes_a, sessions_b - successes_b) > 10
           AS sample_ok,
       z AS z_statistic, if(z < 0, tail, 1 - tail) AS p_value, p_value <= 0.05 AS reject,
       t AS guardrail_t, guardrail_p, guardrail_p <= 0.05 AS guardrail_reject
FROM tails
