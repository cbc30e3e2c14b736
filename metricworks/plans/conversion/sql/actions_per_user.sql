-- with: distinct_actions
SELECT user_id, count(*) AS n,
       100 * (rank() OVER (ORDER BY n) - 1) <= 99 * (count(*) OVER () - 1) AS is_ordinary
FROM distinct_actions
GROUP BY user_id
