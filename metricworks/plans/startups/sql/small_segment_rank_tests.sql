-- with: startup_companies_split, tail_grid
WITH RECURSIVE ranked AS (
    SELECT category_code, country_code, status = 'acquired' AS is_acquired,
           count(*) OVER (PARTITION BY category_code, country_code, funding_total) AS tied,
           rank() OVER (PARTITION BY category_code, country_code ORDER BY funding_total)
               + (tied - 1) / 2 AS mid_rank
    FROM startup_companies_split
    WHERE funding_total > 0 AND status IS NOT NULL
),
tests AS (
    SELECT category_code, country_code,
           count(*) FILTER (is_acquired) AS n_acquired, count(*) - n_acquired AS n_other,
           coalesce(sum(mid_rank) FILTER (is_acquired), 0) - n_acquired * (n_acquired + 1) / 2
               AS u_statistic,
           least(n_acquired, n_other) AS m, greatest(n_acquired, n_other) AS n,
           CASE WHEN m = 0 OR max(tied) = count(*) THEN NULL
                WHEN m <= 8 AND max(tied) = 1 THEN 'exact' ELSE 'normal' END AS p_method,
           (u_statistic - m * n / 2 - 0.5) / nullif(sqrt(
               m * n / 12 * (m + n + 1 - sum(tied * tied - 1) / nullif((m + n) * (m + n - 1), 0))
           ), 0) AS z
    FROM ranked GROUP BY category_code, country_code
),
-- The splits of `size` values against n, by their statistic k, built up one value at a time.
splits AS (
    SELECT m, n, 0 AS size, k, (k = 0)::HUGEINT AS ways
    FROM (SELECT DISTINCT m, n FROM tests WHERE p_method = 'exact'), range(m * n + 1) steps (k)
    UNION ALL
    SELECT m, n, size + 1, k, sum(change) OVER (PARTITION BY m, n, k % (size + 1) ORDER BY k)
    FROM (
        SELECT *, ways - lag(ways, n + size + 1, 0) OVER (PARTITION BY m, n ORDER BY k) AS change
        FROM splits WHERE size < m
    )
),
tails AS (
    SELECT *, (SELECT avg(exp(-z * z * stretch / 2)) / 2 FROM tail_grid) AS tail, (
        SELECT sum(ways) FILTER (k >= u_statistic) / sum(ways)
        FROM splits WHERE splits.m = tests.m AND splits.n = tests.n AND size = tests.m
    ) AS exact_p
    FROM tests
)
SELECT category_code, country_code, n_acquired, n_other, u_statistic, p_method,
       CASE p_method WHEN 'exact' THEN exact_p WHEN 'normal' THEN if(z > 0, tail, 1 - tail) END
           AS p_value,
       p_value <= 0.05 AS reject
FROM tails
