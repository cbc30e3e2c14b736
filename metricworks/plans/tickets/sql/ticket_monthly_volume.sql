-- with: ticket_orders_prepare
SELECT month_number, monthname(created_dt_msk) AS month_name, count(*) AS total_orders
FROM ticket_orders_prepare
GROUP BY ALL
