-- with: ticket_daily_kpis
SELECT sort_order, day_label, count(created_dt_msk) AS day_count,
       avg(orders_count) AS mean_orders, avg(dau) AS mean_dau,
       avg(orders_per_user) AS mean_orders_per_user, avg(mean_one_ticket) AS mean_one_ticket
FROM (
    VALUES (1, 'Mon', 1, 1), (2, 'Tue', 2, 2), (3, 'Wed', 3, 3), (4, 'Thu', 4, 4), (5, 'Fri', 5, 5),
           (6, 'Sat', 6, 6), (7, 'Sun', 7, 7), (8, 'weekday', 1, 5), (9, 'weekend', 6, 7)
) day_labels (sort_order, day_label, first_day, last_day)
LEFT JOIN ticket_daily_kpis ON isodow(created_dt_msk) BETWEEN first_day AND last_day
GROUP BY ALL
