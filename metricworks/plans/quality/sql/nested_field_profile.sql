WITH documents AS (
    SELECT 'deals' AS column_name, to_json(deals) AS document FROM company_rounds
    UNION ALL
    SELECT 'staff', to_json(staff) FROM company_rounds
),
nodes AS (
    SELECT column_name || regexp_replace(fullkey[2:], '\[\d+\]', '[]', 'g') AS field_path,
           CASE type WHEN 'UBIGINT' THEN 'bigint' WHEN 'VARCHAR' THEN 'string' ELSE lower(type) END
               AS value_type,
           coalesce(value::VARCHAR, 'null') AS written
    FROM documents, json_tree(document)
    UNION ALL
    SELECT column_name, 'missing', NULL FROM documents WHERE document IS NULL
)
SELECT field_path, value_type, count(*) AS value_count, count(DISTINCT written) AS distinct_count
FROM nodes
GROUP BY ALL
