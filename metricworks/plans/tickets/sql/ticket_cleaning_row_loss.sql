-- with: ticket_orders_in_range, ticket_orders_prepare
WITH listed AS (SELECT currency_code FROM ticket_orders JOIN ticket_events USING (event_id)),
steps (step_no, step_name, rows_kept) AS (
    SELECT 0, 'raw', count(*) FROM ticket_orders
    UNION ALL SELECT 1, 'known_event', count(*) FROM listed
    UNION ALL SELECT 2, 'known_currency', count(*) FROM listed
              WHERE lower(currency_code) IN ('rub', 'kzt')
    UNION ALL SELECT 3, 'revenue_in_range', count(*) FROM ticket_orders_in_range
    UNION ALL SELECT 4, 'deduplicated', count(*) FROM ticket_orders_prepare
)
SELECT *,
       coalesce(lag(rows_kept) OVER (ORDER BY step_no) - rows_kept, 0) AS rows_lost,
       100 * rows_lost / nullif(max(rows_kept) OVER (), 0) AS lost_percent
FROM steps
