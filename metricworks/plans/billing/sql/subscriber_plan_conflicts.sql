SELECT user_id, count(DISTINCT tariff) FILTER (churn_date IS NULL) AS tariff_count
FROM subscribers
GROUP BY user_id
HAVING tariff_count > 1
