-- with: ticket_buyer_metrics
WITH boxes AS (
    SELECT metric, device, count(x) AS value_count, quantile_cont(x, 0.25) AS q1,
           quantile_cont(x, 0.5) AS q2, quantile_cont(x, 0.75) AS q3
    FROM ticket_buyer_metrics
    GROUP BY ALL
),
placed AS (
    SELECT *, x <= q1 - 1.5 * (q3 - q1) - 1e-6 AS low, x >= q3 + 1.5 * (q3 - q1) + 1e-6 AS high
    FROM ticket_buyer_metrics JOIN boxes USING (metric, device)
)
SELECT metric, device, value_count, q1, q2, q3,
       min(x) FILTER (NOT low) AS whisker_low, max(x) FILTER (NOT high) AS whisker_high,
       count(*) FILTER (low) AS outliers_low, count(*) FILTER (high) AS outliers_high
FROM placed
GROUP BY ALL
