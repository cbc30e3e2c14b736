SELECT city_name, user_id, sum(revenue)::DOUBLE AS spend
FROM delivery_events
WHERE COLUMNS(['city_name', 'user_id', 'revenue']) IS NOT NULL
GROUP BY ALL
