-- with: session_daily_success, session_daily_registration, detectable_shift
SELECT *, ceil(2 * sample_size / avg_daily_users)::BIGINT AS duration_days
FROM (
    SELECT (SELECT avg(success_rate) FROM session_daily_success) AS observed_rate,
           2 * pow(shift / (2 * asin(sqrt(0.309)) - 2 * asin(sqrt(0.3))), 2) AS sample_size,
           (SELECT ceil(avg(unique_users))::BIGINT FROM session_daily_registration)
               AS avg_daily_users
    FROM detectable_shift
)
