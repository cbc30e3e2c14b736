-- with: monthly_usage, usage_under_each_tariff
SELECT *
FROM monthly_usage
LEFT JOIN (SELECT DISTINCT user_id, tariff FROM subscribers) USING (user_id)
LEFT JOIN usage_under_each_tariff USING (user_id, dt_month, tariff)
