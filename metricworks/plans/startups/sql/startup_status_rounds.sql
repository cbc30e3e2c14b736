-- with: market_participants
SELECT status, count(funding_rounds) AS company_count, avg(funding_rounds) AS mean_rounds,
       median(funding_rounds) AS median_rounds, max(funding_rounds) AS max_rounds
FROM market_participants
WHERE status IS NOT NULL
GROUP BY status
