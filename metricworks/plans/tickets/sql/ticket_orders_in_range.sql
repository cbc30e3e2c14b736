-- A value is at most the interpolated 99th percentile when its rank from 0 is at most
-- 0.99 * (n - 1), which avoids comparing with a rounded limit.
SELECT *
FROM (
    SELECT *
    FROM ticket_orders
    WHERE event_id IN (SELECT event_id FROM ticket_events)
      AND (lower(currency_code) = 'rub' AND revenue IS NOT NULL
           OR lower(currency_code) = 'kzt' AND revenue > 0)
    WINDOW currency AS (PARTITION BY lower(currency_code))
    QUALIFY 100 * (rank() OVER (currency ORDER BY revenue) - 1) <= 99 * (count(*) OVER currency - 1)
)
WHERE revenue >= 0
