-- with: first_company_lines
WITH deals AS (SELECT company_id, unnest(deals, recursive := true) FROM first_company_lines),
people AS (SELECT company_id, unnest(staff, recursive := true) FROM first_company_lines),
layouts (table_name, names) AS (
    VALUES ('deals', ['company_id', 'deal_id', 'term_code', 'price_amount', 'acquired_at']),
           ('people', ['company_id', 'person_id', 'network_username']),
           ('education', ['company_id', 'person_id', 'institution'])
),
raw (table_name, cells) AS (
    SELECT 'deals', [company_id::VARCHAR, deal_id::VARCHAR, term_code, price_amount::VARCHAR,
                     if(try_cast(acquired_at AS DATE)::VARCHAR = acquired_at, acquired_at, NULL)]
    FROM deals
    UNION ALL
    SELECT 'people', [company_id::VARCHAR, person_id::VARCHAR, network_username] FROM people
    UNION ALL
    SELECT 'education', [company_id::VARCHAR, person_id::VARCHAR, unnest(institutions)] FROM people
),
tidy AS (
    SELECT table_name, [
        lower(regexp_replace(cell, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g')) FOR cell IN cells
    ] AS cells
    FROM raw
)
SELECT table_name, column_name, count(cells) AS row_count,
       count(cells) - count(DISTINCT cells) AS surplus_rows,
       count(cells) - count(cells[place]) AS null_count,
       count(DISTINCT cells[place]) AS distinct_count
FROM (
    SELECT table_name, unnest(names) AS column_name, generate_subscripts(names, 1) AS place
    FROM layouts
)
LEFT JOIN tidy USING (table_name)
GROUP BY table_name, column_name
