SELECT DISTINCT *
FROM ab_events
WHERE event_name NOT IN ('promo_start', 'promo_end', 'lottery_start')
