-- with: delivery_period_events
SELECT city_name, rest_id, chain_name, cuisine, round(sum(earned), 2)::DECIMAL(18, 2) AS ltv
FROM delivery_period_events
WHERE earned IS NOT NULL
GROUP BY ALL
