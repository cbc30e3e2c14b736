SELECT count(*) AS call_count,
       count(*) FILTER (duration IS NULL OR usage_date IS NULL) AS incomplete_calls,
       min(duration) AS min_duration, max(duration) AS max_duration,
       count(*) FILTER (duration = 0) AS zero_calls,
       zero_calls / nullif(call_count, 0) AS zero_share
FROM usage_records
WHERE meter = 'call'
