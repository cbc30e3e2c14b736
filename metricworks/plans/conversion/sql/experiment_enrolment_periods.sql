-- with: experiment_events_clean
WITH periods AS (
    SELECT ab_test, count(DISTINCT p.user_id) AS user_count,
           count(DISTINCT e.user_id) AS registered_users,
           min(event_dt) AS first_registration, max(event_dt) AS last_registration
    FROM ab_participants p
    LEFT JOIN experiment_events_clean e ON e.user_id = p.user_id AND event_name = 'registration'
    GROUP BY ab_test
)
SELECT *, (
    SELECT count(*)
    FROM periods other
    WHERE other.ab_test <> own.ab_test
      AND other.first_registration <= own.last_registration
      AND other.last_registration >= own.first_registration
) AS concurrent_tests
FROM periods own
