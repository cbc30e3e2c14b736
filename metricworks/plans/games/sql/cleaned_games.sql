-- with: game_catalog_numbers
WITH complete AS (
    SELECT * REPLACE (coalesce(nullif(rating, 'K-A'), 'Unknown') AS rating)
    FROM game_catalog_numbers
    WHERE COLUMNS(['game_name', 'genre', 'year_of_release']) IS NOT NULL
),
means AS (
    SELECT platform, year_of_release, avg(eu_sales) AS eu_mean, avg(jp_sales) AS jp_mean
    FROM complete GROUP BY ALL
),
stripped AS (
    SELECT * EXCLUDE (game_name, platform, genre, rating),
           regexp_replace(
               COLUMNS(['game_name', 'platform', 'genre', 'rating']),
               '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g'
           )
    FROM complete LEFT JOIN means USING (platform, year_of_release)
)
SELECT lower(game_name) AS game_name, platform,
       try_cast(trunc(year_of_release) AS INT) AS year_of_release, lower(genre) AS genre,
       na_sales, coalesce(eu_sales, eu_mean) AS eu_sales,
       coalesce(jp_sales, jp_mean) AS jp_sales, other_sales,
       try_cast(trunc(coalesce(critic_score, -1)) AS INT) AS critic_score,
       coalesce(user_score, -1) AS user_score, rating
FROM stripped
