SELECT *, revenue * commission AS earned
FROM delivery_events
WHERE city_name IS NOT NULL AND log_date BETWEEN DATE '2021-05-01' AND DATE '2021-06-30'
