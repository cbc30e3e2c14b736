-- with: monthly_bills
WITH prices AS (
    FROM tariffs QUALIFY price_id = max(price_id) OVER (PARTITION BY tariff_name, valid_from)
),
quotes AS (
    SELECT user_id, dt_month, tariff, valid_from, price_id, p.monthly_fee,
           (p.monthly_fee
            + (greatest(month_duration, minutes_included) - minutes_included) * price_per_minute
            + (greatest(month_sms, messages_included) - messages_included) * price_per_message
           )::DOUBLE
           + ((greatest(month_mb_traffic, mb_included) - mb_included) * price_per_gb)::DOUBLE / 1024
               AS total_cost
    FROM monthly_bills LEFT JOIN prices p ON tariff_name = tariff AND valid_from <= dt_month
)
SELECT * EXCLUDE (valid_from), total_cost - lead(total_cost) OVER latest_first AS cost_change
FROM quotes
WINDOW latest_first AS (PARTITION BY user_id, dt_month, tariff ORDER BY valid_from DESC)
QUALIFY row_number() OVER latest_first = 1
