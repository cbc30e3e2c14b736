-- Midpoints for Craig's integrals, which stand in for the missing error and beta functions:
--   P(Z > |z|) = avg(exp(-z * z * stretch / 2)) / 2
--   P(T > |t|) = avg(pow(1 + t * t * stretch / df, -df / 2)) / 2
SELECT 1 / pow(sin((i + 0.5) * pi() / 100000), 2) AS stretch
FROM range(50000) steps (i)
