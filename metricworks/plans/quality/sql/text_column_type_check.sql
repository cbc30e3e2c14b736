WITH cells AS (
    SELECT 'game_catalog' AS table_name, column_name, cell
    FROM (FROM game_catalog UNION ALL BY NAME SELECT NULL AS genre)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (
        game_name, platform, genre, eu_sales, jp_sales, user_score, rating
    ))
    UNION ALL
    SELECT 'company_rounds', column_name, cell
    FROM (FROM company_rounds UNION ALL BY NAME SELECT NULL AS status)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (
        company_name, category_code, status, founded_at, closed_at, web_domain, network_username,
        country_code, funded_at, funding_round_type
    ))
)
SELECT table_name, column_name, count(cell) AS filled_count,
       count(*) FILTER (regexp_full_match(cell, '-?[0-9]+(\.[0-9]+)?')) AS number_count,
       count(*) FILTER (length(cell) = 10 AND try_cast(cell AS DATE)::VARCHAR = cell) AS date_count,
       CASE WHEN number_count > filled_count / 2 THEN 'number'
            WHEN date_count > filled_count / 2 THEN 'date' ELSE 'text' END AS suggested_type,
       CASE suggested_type WHEN 'number' THEN filled_count - number_count
                           WHEN 'date' THEN filled_count - date_count ELSE 0 END AS lost_count
FROM cells
GROUP BY table_name, column_name
