-- with: experiment_events_clean
SELECT *,
       min(event_dt) FILTER (event_name = 'registration') OVER (PARTITION BY user_id)
           AS registration_dt,
       (epoch_us(event_dt) - epoch_us(registration_dt)) / 86400e6 AS lifetime_days
FROM experiment_events_clean
WHERE user_id IN (SELECT user_id FROM ab_participants)
QUALIFY lifetime_days BETWEEN 0 AND 7
