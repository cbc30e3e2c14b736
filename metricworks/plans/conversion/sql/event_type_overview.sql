SELECT event_name, event_name IN ('promo_start', 'promo_end', 'lottery_start') AS is_notice,
       count(*) AS row_count, count(DISTINCT user_id) AS user_count,
       min(event_dt) AS first_event_dt, max(event_dt) AS last_event_dt
FROM ab_events
GROUP BY event_name
