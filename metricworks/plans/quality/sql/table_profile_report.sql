WITH sizes (table_name, n, exact, tidy) AS (
    SELECT 'ticket_events', (SELECT count(*) FROM ticket_events),
           (SELECT count(*) FROM (SELECT DISTINCT * EXCLUDE (event_id) FROM ticket_events)),
           (SELECT count(*) FROM (
               SELECT DISTINCT lower(regexp_replace(
                   COLUMNS(* EXCLUDE (event_id))::VARCHAR,
                   '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g'
               )) FROM ticket_events
           ))
    UNION ALL
    SELECT 'ab_participants', (SELECT count(*) FROM ab_participants),
           (SELECT count(*) FROM (SELECT DISTINCT * FROM ab_participants)),
           (SELECT count(*) FROM (
               SELECT DISTINCT lower(regexp_replace(
                   COLUMNS(*)::VARCHAR,
                   '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g'
               )) FROM ab_participants
           ))
    UNION ALL
    SELECT 'company_rounds', (SELECT count(*) FROM company_rounds),
           (SELECT count(*) FROM (SELECT DISTINCT * EXCLUDE (line_no) FROM company_rounds)),
           (SELECT count(*) FROM (
               SELECT DISTINCT deals, staff, lower(regexp_replace(
                   COLUMNS(* EXCLUDE (line_no, deals, staff))::VARCHAR,
                   '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g'
               )) FROM company_rounds
           ))
),
cells (table_name, column_name, value_text, is_category) AS (
    SELECT 'ticket_events', column_name, value_text, column_name IN (
        'event_type_main', 'region_name', 'city_name', 'venue_name', 'organizers'
    )
    FROM (SELECT COLUMNS(*)::VARCHAR FROM ticket_events)
    UNPIVOT INCLUDE NULLS (value_text FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'ab_participants', column_name, value_text, column_name IN (
        'test_group', 'ab_test', 'device'
    )
    FROM (SELECT COLUMNS(*)::VARCHAR FROM ab_participants)
    UNPIVOT INCLUDE NULLS (value_text FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'company_rounds', column_name, value_text, column_name IN (
        'category_code', 'status', 'country_code', 'funding_round_type'
    )
    FROM (SELECT COLUMNS(*)::VARCHAR FROM company_rounds)
    UNPIVOT INCLUDE NULLS (value_text FOR column_name IN (COLUMNS(*)))
)
SELECT table_name, unnest(['rows', 'copies', 'tidy_copies']) AS finding,
       NULL::VARCHAR AS column_name, NULL::VARCHAR AS value_text,
       unnest([n, n - exact, n - tidy]) AS tally
FROM sizes
UNION ALL
SELECT table_name, unnest(['nulls', 'distinct']), column_name, NULL,
       unnest([count(is_category) - count(value_text), count(DISTINCT value_text)])
FROM sizes
JOIN information_schema.columns USING (table_name)
LEFT JOIN cells USING (table_name, column_name)
GROUP BY table_name, column_name
UNION ALL
SELECT table_name, 'value', column_name, value_text, count(*)
FROM cells
WHERE is_category
GROUP BY ALL
