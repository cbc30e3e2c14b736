-- with: ticket_buyer_metrics, tail_grid
WITH ranked AS (
    SELECT *, count(*) OVER (PARTITION BY metric, x) AS tied,
           rank() OVER (PARTITION BY metric ORDER BY x) + (tied - 1) / 2 AS mid_rank
    FROM ticket_buyer_metrics
    WHERE x IS NOT NULL
),
tests AS (
    SELECT metric,
           count(x) FILTER (device = 'mobile') AS n_mobile,
           count(x) FILTER (device = 'desktop') AS n_desktop,
           avg(x) FILTER (device = 'mobile') AS mean_mobile,
           avg(x) FILTER (device = 'desktop') AS mean_desktop,
           coalesce(sum(mid_rank) FILTER (device = 'mobile'), 0) - n_mobile * (n_mobile + 1) / 2
               AS u_statistic,
           (u_statistic - n_mobile * n_desktop / 2 - 0.5) / nullif(sqrt(
               n_mobile * n_desktop / 12
               * (count(x) + 1 - sum(tied * tied - 1) / nullif(count(x) * (count(x) - 1), 0))
           ), 0) AS z
    FROM (VALUES ('orders_per_user'), ('mean_days_between')) metrics (metric)
    LEFT JOIN ranked USING (metric)
    GROUP BY metric
),
tails AS (SELECT *, (SELECT avg(exp(-z * z * stretch / 2)) / 2 FROM tail_grid) AS tail FROM tests)
SELECT * EXCLUDE (z, tail), if(z > 0, tail, 1 - tail) AS p_value, p_value <= 0.05 AS reject
FROM tails
