-- with: ticket_orders_prepare
SELECT created_dt_msk, count(*) AS orders_count, count(DISTINCT user_id) AS dau,
       round(100 * orders_count / dau) / 100 AS orders_per_user,
       avg(one_ticket_revenue_rub) AS mean_one_ticket
FROM ticket_orders_prepare
WHERE season = 'autumn'
GROUP BY created_dt_msk
