-- with: game_catalog_numbers
SELECT platform, year_of_release, column_name, count(sales) AS known_count,
       count(*) - count(sales) AS missing_count, avg(sales) AS fill_value
FROM game_catalog_numbers UNPIVOT INCLUDE NULLS (sales FOR column_name IN (eu_sales, jp_sales))
WHERE COLUMNS(['game_name', 'genre', 'year_of_release', 'platform']) IS NOT NULL
GROUP BY ALL
