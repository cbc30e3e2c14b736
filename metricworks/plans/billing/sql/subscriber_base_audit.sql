SELECT count(*) AS row_count, count(DISTINCT user_id) AS distinct_users,
       avg((churn_date IS NULL)::INT) AS active_share,
       count(*) FILTER (is_incomplete OR churn_date IS NULL) AS rows_with_nulls,
       count(*) FILTER (is_incomplete) AS incomplete_rows
FROM (
    SELECT *, age || first_name || last_name || city || reg_date || tariff IS NULL AS is_incomplete
    FROM subscribers
)
