-- with: detectable_shift
WITH segments AS (
    SELECT region, device, count(*) FILTER (page_counter >= 4) / count(*) AS baseline,
           ceil(count(DISTINCT (session_date, user_id)) / count(DISTINCT session_date))::BIGINT
               AS avg_daily_users
    FROM app_sessions
    WHERE test_group IS NULL AND region IS NOT NULL AND device IS NOT NULL
    GROUP BY ALL
),
grid AS (
    SELECT *, baseline * (1 + effect_percent / 100) AS target, (FROM detectable_shift) AS shift
    FROM (SELECT *, unnest([1, 3, 5, 10]) AS effect_percent FROM segments)
)
SELECT region, device, effect_percent, baseline,
       CASE WHEN baseline > 0 AND target <= 1
            THEN 2 * pow(shift / (2 * asin(sqrt(target)) - 2 * asin(sqrt(baseline))), 2)
       END AS sample_size,
       avg_daily_users, ceil(2 * sample_size / avg_daily_users)::BIGINT AS duration_days
FROM grid
