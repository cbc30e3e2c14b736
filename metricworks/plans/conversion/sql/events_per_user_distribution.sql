-- with: actions_per_user
SELECT stage, count(n) AS user_count, avg(n) AS mean_events, stddev_samp(n) AS std_events,
       min(n) AS min_events, quantile_cont(n, 0.25) AS p25, quantile_cont(n, 0.5) AS p50,
       quantile_cont(n, 0.75) AS p75, max(n) AS max_events
FROM (VALUES ('all_users'), ('trimmed')) stages (stage)
LEFT JOIN actions_per_user ON stage = 'all_users' OR is_ordinary
GROUP BY stage
