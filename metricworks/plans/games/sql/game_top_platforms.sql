-- with: game_catalog_prepare
SELECT row_number() OVER (ORDER BY count(*) DESC, platform)::INT AS place, platform,
       count(*) AS game_count
FROM game_catalog_prepare
WHERE platform IS NOT NULL
GROUP BY platform
QUALIFY place <= 7
