SELECT year(try_cast(funded_at AS DATE))::INT AS funding_year, count(raised_amount) AS rounds_count,
       median(raised_amount) AS typical_round_size
FROM company_rounds
WHERE try_cast(funded_at AS DATE)::VARCHAR = funded_at
GROUP BY funding_year
HAVING rounds_count > 50
