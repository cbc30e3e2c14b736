SELECT *
FROM (
    VALUES ('smart', 550, 500, 15360, 50, 3, 200, 3), ('ultra', 1950, 1000, 30720, 100, 1, 150, 1)
) terms (tariff, monthly_fee, minutes, megabytes, messages, per_minute, per_gb, per_message)
