-- with: clean_enrolments, attribution_window_events
SELECT *,
       user_id IN (SELECT user_id FROM attribution_window_events WHERE event_name = 'purchase')
           AS converted
FROM clean_enrolments
