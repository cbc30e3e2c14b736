-- with: delivery_period_events
-- Every new user with each day of their first week on which they came; null if there is none.
SELECT DISTINCT newcomer.*, (visit.log_date - newcomer.first_date)::INT AS day_since_install
FROM (
    SELECT DISTINCT city_name, user_id, first_date
    FROM delivery_events
    WHERE city_name IS NOT NULL AND user_id IS NOT NULL
      AND first_date BETWEEN DATE '2021-05-01' AND DATE '2021-06-24'
) newcomer
LEFT JOIN delivery_period_events visit
    ON visit.city_name = newcomer.city_name AND visit.user_id = newcomer.user_id
    AND visit.log_date BETWEEN newcomer.first_date AND newcomer.first_date + 7
