-- with: active_bills
SELECT tariff, count(DISTINCT user_id) AS total_users, count(*) AS bill_count,
       round(sum(scaled_cost) / (1024 * bill_count)) / 100 AS avg_total_cost
FROM active_bills
GROUP BY tariff
