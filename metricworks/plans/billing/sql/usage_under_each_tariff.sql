-- with: monthly_usage, tariff_terms
-- Costs are whole numbers of 1/102400ths, as data is metered in hundredths of a megabyte.
SELECT user_id, dt_month, tariff, monthly_fee,
       greatest(month_duration, minutes) - minutes AS duration_over,
       greatest(month_mb_traffic, megabytes) - megabytes AS mb_over,
       greatest(month_sms, messages) - messages AS sms_over,
       102400 * (monthly_fee + duration_over * per_minute + sms_over * per_message)
           + (100 * mb_over)::BIGINT * per_gb AS scaled_cost
FROM (SELECT *, unnest((SELECT list(t) FROM tariff_terms t), recursive := true) FROM monthly_usage)
