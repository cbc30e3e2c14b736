-- with: active_bills, usage_under_each_tariff
SELECT tariff, cheapest_tariff, count(*) AS total_users, avg(saving) / 102400 AS avg_monthly_saving
FROM (
    SELECT bill.tariff, quote.tariff AS cheapest_tariff,
           avg(bill.scaled_cost - quote.scaled_cost) AS saving
    FROM active_bills bill JOIN usage_under_each_tariff quote USING (user_id, dt_month)
    WHERE bill.scaled_cost IS NOT NULL
    GROUP BY user_id, bill.tariff, quote.tariff
    QUALIFY 1 = row_number() OVER (
        PARTITION BY user_id, bill.tariff
        ORDER BY saving DESC, quote.tariff <> bill.tariff, quote.tariff
    )
)
GROUP BY ALL
