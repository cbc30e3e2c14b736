-- with: company_deals
SELECT row_number() OVER (ORDER BY median_price DESC, iqr DESC, category_code)::INT AS place, *
FROM (
    SELECT category_code, count(*) AS deal_count, quantile_cont(price_amount, 0.25) AS q1,
           median(price_amount) AS median_price, quantile_cont(price_amount, 0.75) AS q3,
           q3 - q1 AS iqr
    FROM company_deals
    WHERE category_code IS NOT NULL AND price_amount IS NOT NULL
    GROUP BY category_code
)
QUALIFY place <= 7
