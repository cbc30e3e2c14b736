-- with: distinct_actions
SELECT event_name, count(*) AS row_count, row_count - count(details) AS missing_count,
       missing_count / row_count AS missing_share
FROM distinct_actions
GROUP BY event_name
