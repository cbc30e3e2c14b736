SELECT currency, column_name, count(x) AS value_count, avg(x) AS mean_value,
       stddev_samp(x) AS std_value, min(x) AS min_value, quantile_cont(x, 0.25) AS p25,
       quantile_cont(x, 0.5) AS p50, quantile_cont(x, 0.75) AS p75, max(x) AS max_value
FROM (
    SELECT lower(currency_code) AS currency,
           unnest(['revenue', 'total', 'tickets_count', 'days_since_prev']) AS column_name,
           unnest([revenue, total, tickets_count, days_since_prev]) AS x
    FROM ticket_orders
    WHERE currency_code IS NOT NULL
)
GROUP BY ALL
