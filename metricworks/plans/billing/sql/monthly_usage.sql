SELECT user_id, date_trunc('month', usage_date)::DATE AS dt_month,
       ceil(sum(duration) FILTER (meter = 'call'))::BIGINT AS month_duration,
       (sum(mb_used) FILTER (meter = 'internet'))::DECIMAL(20, 2) AS month_mb_traffic,
       nullif(count(*) FILTER (meter = 'message'), 0) AS month_sms,
       (month_duration > 0 OR month_mb_traffic > 0 OR month_sms > 0) IS TRUE AS has_usage
FROM usage_records
WHERE usage_date IS NOT NULL
GROUP BY user_id, dt_month
