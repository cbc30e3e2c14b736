WITH parsed AS (
    SELECT * EXCLUDE (eu_sales, jp_sales, user_score),
           try_cast(regexp_extract(
               COLUMNS(['eu_sales', 'jp_sales', 'user_score']),
               '^\s*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)\s*$', 1
           ) AS DOUBLE)
    FROM game_catalog
)
SELECT * REPLACE (
    if(isfinite(eu_sales), eu_sales, NULL) AS eu_sales,
    if(isfinite(jp_sales), jp_sales, NULL) AS jp_sales,
    if(isfinite(user_score), user_score, NULL) AS user_score
)
FROM parsed
