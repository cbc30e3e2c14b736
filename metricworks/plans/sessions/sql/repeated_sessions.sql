SELECT user_id, session_id, count(*) AS row_count, min(page_counter) AS min_pages,
       max(page_counter) AS max_pages
FROM app_sessions
GROUP BY ALL
HAVING row_count > 1
