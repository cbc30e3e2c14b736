SELECT page_counter, count(*) AS sessions,
       sum(sessions) OVER (ORDER BY page_counter DESC NULLS LAST) / sum(sessions) OVER ()
           AS share_at_least
FROM app_sessions
WHERE test_group IS NULL
GROUP BY page_counter
QUALIFY page_counter IS NOT NULL
