-- with: company_deals
WITH fenced AS (
    SELECT *, quantile_cont(funding_total, 0.25) OVER () AS q1,
           quantile_cont(funding_total, 0.75) OVER () AS q3,
           greatest(q1 - 1.5 * (q3 - q1), 0) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence
    FROM company_deals
    WHERE funding_total > 0 AND price_amount IN (0, 1)
)
SELECT company_id, deal_id, price_amount, funding_total, lower_fence, upper_fence,
       funding_total > upper_fence AS is_outlier,
       round(50 * (
           sum(1 + sign(lower_fence - funding_total)) OVER ()
           + max(funding_total = lower_fence) OVER ()::INT
       ) / count(*) OVER ())::INT AS lower_percentile,
       round(50 * (
           sum(1 + sign(upper_fence - funding_total)) OVER ()
           + max(funding_total = upper_fence) OVER ()::INT
       ) / count(*) OVER ())::INT AS upper_percentile
FROM fenced
