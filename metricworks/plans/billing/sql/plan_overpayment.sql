-- with: active_bills
SELECT tariff, count(DISTINCT user_id) AS total_users, count(*) AS bill_count,
       round(sum(scaled_cost) / (1024 * bill_count)) / 100 AS avg_total_cost,
       round(sum(scaled_cost - 102400 * monthly_fee) / (1024 * bill_count)) / 100 AS overcost
FROM active_bills
WHERE scaled_cost > 102400 * monthly_fee
GROUP BY tariff
