-- with: clean_enrolments, attribution_window_events
SELECT ab_test, test_group, step, step_no, count(DISTINCT e.user_id) AS users,
       users / count(DISTINCT p.user_id) AS arm_share
FROM (
    SELECT *, unnest(['registration', 'login', 'product_page', 'product_cart', 'purchase']) AS step,
           unnest([1, 2, 3, 4, 5]) AS step_no
    FROM clean_enrolments
) p
LEFT JOIN attribution_window_events e ON e.user_id = p.user_id AND event_name = step
GROUP BY ab_test, test_group, step, step_no
