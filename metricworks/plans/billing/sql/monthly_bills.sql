-- with: exact_bills
SELECT user_id, dt_month, tariff, month_duration, month_mb_traffic, month_sms, duration_over,
       mb_over::DOUBLE / 1024 AS gb_traffic_over, sms_over, monthly_fee,
       scaled_cost / 102400 AS total_cost
FROM exact_bills
