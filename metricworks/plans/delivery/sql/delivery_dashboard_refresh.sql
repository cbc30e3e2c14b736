-- with: delivery_dau, delivery_daily_conversion, delivery_average_order_value
-- with: delivery_top_restaurants, delivery_top_dishes
-- with: delivery_retention, delivery_cohort_retention
SELECT city AS city_name,
       (SELECT avg(dau) FROM delivery_dau WHERE city_name = city) AS mean_dau,
       mean_conversion_rate,
       (SELECT sum(order_count) FROM delivery_average_order_value WHERE city_name = city)::BIGINT
           AS order_count,
       (SELECT sum(commission_total) FROM delivery_average_order_value WHERE city_name = city)
           ::DECIMAL(18, 2) AS commission_total,
       (SELECT rest_id FROM delivery_top_restaurants WHERE city_name = city AND place = 1)
           AS top_rest_id,
       (SELECT dish_name FROM delivery_top_dishes WHERE city_name = city AND place = 1)
           AS top_dish_name,
       (SELECT retention_rate FROM delivery_retention
        WHERE city_name = city AND day_since_install = 1) AS day_1_retention,
       (SELECT count(DISTINCT cohort_month) FROM delivery_cohort_retention WHERE city_name = city)
           AS cohort_count
FROM (
    SELECT city_name AS city, avg(conversion_rate) AS mean_conversion_rate
    FROM delivery_daily_conversion
    GROUP BY ALL
)
