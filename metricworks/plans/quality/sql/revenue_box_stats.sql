WITH placed AS (
    SELECT lower(currency_code) AS currency, device_type_canonical, revenue AS x,
           quantile_cont(x, 0.25) OVER box AS q1, quantile_cont(x, 0.75) OVER box AS q3,
           x <= q1 - 1.5 * (q3 - q1) - 1e-6 AS low, x >= q3 + 1.5 * (q3 - q1) + 1e-6 AS high
    FROM ticket_orders
    WHERE COLUMNS(['currency_code', 'device_type_canonical', 'revenue']) IS NOT NULL
    WINDOW box AS (PARTITION BY lower(currency_code), device_type_canonical)
)
SELECT currency, device_type_canonical, count(*) AS value_count, q1, median(x) AS q2, q3,
       min(x) FILTER (NOT low) AS whisker_low, max(x) FILTER (NOT high) AS whisker_high,
       count(*) FILTER (low) AS outliers_low, count(*) FILTER (high) AS outliers_high
FROM placed
GROUP BY ALL
