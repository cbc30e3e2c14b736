SELECT row_number() OVER (ORDER BY sum(duration) DESC, user_id, usage_date)::INT AS place,
       user_id, usage_date, sum(duration)::DOUBLE / 60 AS total_hours
FROM usage_records
WHERE meter = 'call' AND usage_date IS NOT NULL AND duration IS NOT NULL
GROUP BY user_id, usage_date
QUALIFY place <= 10
