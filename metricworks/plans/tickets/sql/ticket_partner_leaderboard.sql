-- with: ticket_orders_prepare
SELECT row_number() OVER (ORDER BY total_orders DESC, service_name)::INT AS place, *,
       total_revenue / nullif(sum(total_revenue) OVER (), 0) AS revenue_share
FROM (
    SELECT service_name, count(DISTINCT event_id) AS unique_events, count(*) AS total_orders,
           coalesce(sum(revenue_rub), 0) AS total_revenue
    FROM ticket_orders_prepare
    WHERE service_name IS NOT NULL
    GROUP BY service_name
    ORDER BY total_orders DESC, service_name
    LIMIT 10
)
