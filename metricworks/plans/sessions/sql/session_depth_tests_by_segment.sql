-- with: tail_grid
WITH ranked AS (
    SELECT region, device, if(test_group = 'A', page_counter, NULL) AS a,
           if(test_group = 'B', page_counter, NULL) AS b,
           count(*) OVER (PARTITION BY region, device, page_counter) AS tied,
           rank() OVER (PARTITION BY region, device ORDER BY page_counter) + (tied - 1) / 2
               AS mid_rank
    FROM app_sessions
    WHERE test_group IN ('A', 'B') AND COLUMNS(['region', 'device', 'page_counter']) IS NOT NULL
),
tests AS (
    SELECT region, device, count(a) AS n_a, count(b) AS n_b, avg(a) AS mean_a, avg(b) AS mean_b,
           var_samp(a) / n_a AS error_a, var_samp(b) / n_b AS error_b, n_a + n_b AS n,
           (mean_a - mean_b) / nullif(sqrt(error_a + error_b), 0) AS t,
           pow(error_a + error_b, 2)
               / nullif(pow(error_a, 2) / (n_a - 1) + pow(error_b, 2) / (n_b - 1), 0) AS df,
           coalesce(sum(mid_rank) FILTER (a IS NOT NULL), 0) - n_a * (n_a + 1) / 2 AS u,
           greatest(abs(u - n_a * n_b / 2) - 0.5, 0) / nullif(sqrt(
               n_a * n_b / 12 * (n + 1 - sum(tied * tied - 1) / nullif(n * (n - 1), 0))
           ), 0) AS z
    FROM ranked
    GROUP BY region, device
)
SELECT region, device, n_a, n_b, mean_a, mean_b, t AS t_statistic, df AS welch_df,
       (SELECT avg(pow(1 + t * t * stretch / df, -df / 2)) FROM tail_grid) AS welch_p,
       u AS u_statistic, (SELECT avg(exp(-z * z * stretch / 2)) FROM tail_grid) AS rank_p
FROM tests
