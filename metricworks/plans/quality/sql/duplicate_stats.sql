WITH sizes (table_name, n) AS (
    SELECT 'ab_events', count(*) FROM ab_events e GROUP BY e
    UNION ALL SELECT 'ab_participants', count(*) FROM ab_participants p GROUP BY p
    UNION ALL SELECT 'app_sessions', count(*) FROM app_sessions GROUP BY user_id, session_id
    UNION ALL SELECT 'ticket_orders', count(*)
              FROM (SELECT * EXCLUDE (order_id) FROM ticket_orders) o GROUP BY o
    UNION ALL SELECT 'game_catalog', count(*) FROM game_catalog g GROUP BY g
    UNION ALL SELECT unnest([
        'ab_events', 'ab_participants', 'app_sessions', 'ticket_orders', 'game_catalog'
    ]), 0
)
SELECT table_name, sum(n)::BIGINT AS row_count, count(*) FILTER (n > 1) AS duplicate_groups,
       row_count - count(*) FILTER (n = 1) AS rows_in_groups,
       rows_in_groups - duplicate_groups AS surplus_rows,
       surplus_rows / nullif(row_count, 0) AS surplus_share,
       rows_in_groups / nullif(row_count, 0) AS in_groups_share
FROM sizes
GROUP BY table_name
