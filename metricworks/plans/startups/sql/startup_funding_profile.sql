-- with: market_participants
SELECT count(x) AS company_count, avg(x) / 1e6 AS mean_mln, stddev_samp(x) / 1e6 AS std_mln,
       min(x) / 1e6 AS min_mln, max(q1) / 1e6 AS p25_mln, median(x) / 1e6 AS p50_mln,
       max(q3) / 1e6 AS p75_mln, max(x) / 1e6 AS max_mln,
       count(*) FILTER (x > q3 + 1.5 * (q3 - q1)) AS outlier_count
FROM (
    SELECT funding_total AS x, quantile_cont(x, 0.25) OVER () AS q1,
           quantile_cont(x, 0.75) OVER () AS q3
    FROM market_participants
)
