-- with: ticket_orders_prepare
WITH cells AS (
    SELECT season,
           unnest(['event_type_main', 'device_type_canonical', 'age_limit']) AS dimension,
           unnest([event_type_main, device_type_canonical, age_limit::VARCHAR]) AS segment
    FROM ticket_orders_prepare
    WHERE season IN ('summer', 'autumn')
),
totals AS (
    SELECT count(*) FILTER (season = 'summer') AS summer,
           count(*) FILTER (season = 'autumn') AS autumn
    FROM ticket_orders_prepare
)
SELECT dimension, segment,
       nullif(count(*) FILTER (season = 'summer'), 0) AS summer_orders,
       nullif(count(*) FILTER (season = 'autumn'), 0) AS autumn_orders,
       round(1000 * summer_orders / (SELECT summer FROM totals)) / 1000 AS summer_share,
       round(1000 * autumn_orders / (SELECT autumn FROM totals)) / 1000 AS autumn_share
FROM cells
WHERE segment IS NOT NULL
GROUP BY dimension, segment
