-- with: customer_spend
SELECT city_name, count(*) AS value_count, avg(spend) AS mean_value,
       stddev_samp(spend) AS std_value, min(spend) AS min_value, quantile_cont(spend, 0.25) AS p25,
       quantile_cont(spend, 0.5) AS p50, quantile_cont(spend, 0.75) AS p75, max(spend) AS max_value
FROM customer_spend
GROUP BY city_name
