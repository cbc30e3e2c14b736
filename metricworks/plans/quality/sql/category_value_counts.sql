SELECT table_name, column_name, value_text, count(*) AS row_count
FROM (
    SELECT 'ticket_orders' AS table_name, column_name, value_text
    FROM (SELECT COLUMNS(*)::VARCHAR FROM ticket_orders)
    UNPIVOT INCLUDE NULLS (value_text FOR column_name IN (
        cinema_circuit, age_limit, currency_code, device_type_canonical, service_name
    ))
    UNION ALL
    SELECT 'app_sessions', column_name, value_text
    FROM (SELECT COLUMNS(*)::VARCHAR FROM app_sessions)
    UNPIVOT INCLUDE NULLS (value_text FOR column_name IN (
        registration_flag, page_counter, region, device, test_group
    ))
    UNION ALL
    SELECT 'game_catalog', column_name, value_text
    FROM game_catalog
    UNPIVOT INCLUDE NULLS (value_text FOR column_name IN (platform, genre, rating))
)
GROUP BY ALL
