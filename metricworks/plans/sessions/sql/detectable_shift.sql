-- The mean at which a z statistic leaves the central 95% with probability 0.8.
SELECT 2.8015817870136e0 AS shift
