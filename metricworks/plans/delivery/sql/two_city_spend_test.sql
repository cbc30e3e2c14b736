-- with: customer_spend, tail_grid
WITH customers AS (
    SELECT *, if(city_name = 'Ostrivan', spend, NULL) AS a,
           if(city_name = 'Velmorsk', spend, NULL) AS b
    FROM customer_spend
    WHERE city_name IN ('Ostrivan', 'Velmorsk')
    QUALIFY count(*) OVER (PARTITION BY user_id) = 1
),
trimmed AS (
    FROM customers
    WINDOW city AS (PARTITION BY city_name)
    QUALIFY 100 * (rank() OVER (city ORDER BY spend) - 1) <= 99 * (count(*) OVER city - 1)
),
ranked AS (
    SELECT *, count(*) OVER (PARTITION BY spend) AS tied,
           rank() OVER (ORDER BY spend) + (tied - 1) / 2 AS mid_rank
    FROM customers
),
by_mean AS (
    SELECT count(a) AS n_1, count(b) AS n_2, avg(a) AS mean_1, avg(b) AS mean_2,
           var_samp(a) / n_1 AS error_a, var_samp(b) / n_2 AS error_b,
           (mean_1 - mean_2) / nullif(sqrt(error_a + error_b), 0) AS t,
           pow(error_a + error_b, 2)
               / nullif(pow(error_a, 2) / (n_1 - 1) + pow(error_b, 2) / (n_2 - 1), 0) AS df
    FROM trimmed
),
by_rank AS (
    SELECT count(a) AS n_1, count(b) AS n_2, avg(a) AS mean_1, avg(b) AS mean_2, n_1 + n_2 AS n,
           sum(mid_rank) FILTER (a IS NOT NULL) - n_1 * (n_1 + 1) / 2 AS u,
           CASE WHEN least(n_1, n_2) > 1 THEN (u - n_1 * n_2 / 2 - 0.5) / nullif(sqrt(
               n_1 * n_2 / 12 * (n + 1 - sum(tied * tied - 1) / (n * (n - 1)))
           ), 0) END AS z
    FROM ranked
),
tails AS (
    SELECT 'welch' AS test_name, n_1, n_2, mean_1, mean_2, t AS statistic, t > 0 AS is_ahead,
           (SELECT avg(pow(1 + t * t * stretch / df, -df / 2)) / 2 FROM tail_grid) AS tail
    FROM by_mean
    UNION ALL
    SELECT 'mann_whitney', n_1, n_2, mean_1, mean_2, if(z IS NULL, NULL, u), z > 0,
           (SELECT avg(exp(-z * z * stretch / 2)) / 2 FROM tail_grid)
    FROM by_rank
)
SELECT * EXCLUDE (is_ahead, tail), if(is_ahead, tail, 1 - tail) AS p_value,
       p_value <= 0.05 AS reject
FROM tails
