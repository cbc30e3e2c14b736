-- with: ticket_orders_prepare
SELECT event_type_main,
       avg(one_ticket_revenue_rub) FILTER (season = 'summer') AS summer_mean,
       avg(one_ticket_revenue_rub) FILTER (season = 'autumn') AS autumn_mean,
       100 * (autumn_mean - summer_mean) / nullif(summer_mean, 0) AS change_percent
FROM ticket_orders_prepare
WHERE season IN ('summer', 'autumn') AND event_type_main IS NOT NULL
GROUP BY event_type_main
