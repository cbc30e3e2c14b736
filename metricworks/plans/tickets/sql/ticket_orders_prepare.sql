-- with: ticket_orders_in_range
SELECT order_id, user_id, created_dt_msk, event_id, event_type_main, region_name, age_limit,
       lower(o.currency_code) AS currency_code, device_type_canonical, service_name,
       tickets_count, days_since_prev,
       if(lower(o.currency_code) = 'rub', revenue, revenue * curs / nullif(nominal, 0))
           AS revenue_rub,
       revenue_rub / nullif(tickets_count, 0) AS one_ticket_revenue_rub,
       month(created_dt_msk)::INT AS month_number,
       CASE WHEN month_number BETWEEN 3 AND 5 THEN 'spring'
            WHEN month_number BETWEEN 6 AND 8 THEN 'summer'
            WHEN month_number BETWEEN 9 AND 11 THEN 'autumn'
            ELSE 'winter' END AS season
FROM (
    SELECT * EXCLUDE (order_id), min(order_id) AS order_id FROM ticket_orders_in_range GROUP BY ALL
) o
JOIN ticket_events USING (event_id)
LEFT JOIN fx_rates ON rate_date = created_dt_msk
