-- with: company_people
SELECT count(*) AS company_count, min(n) AS min_people, quantile_cont(n, 0.25) AS p25,
       quantile_cont(n, 0.5) AS p50, quantile_cont(n, 0.75) AS p75, quantile_cont(n, 0.99) AS p99,
       max(n) AS max_people
FROM (SELECT count(*)::INT AS n FROM company_people GROUP BY company_id)
