-- with: plausible_listings
SELECT city, count(*) AS count_ads, count(days_exposition) AS count_closed,
       round(100 * count_closed / count_ads) / 100 AS share_closed,
       round(1000 * sum(days_exposition) / (304 * count_closed)) / 100 AS months_to_close,
       avg(price_per_m2) AS avg_price_per_m2, avg(total_area) AS avg_total_area,
       avg(living_area) AS avg_living_area,
       coalesce(avg(total_area) FILTER (rooms = 0), 0) AS avg_studio_area,
       avg(ceiling_height) AS avg_ceiling_height,
       quantile_disc(COLUMNS('^(rooms|balcony|floor.*)$'), 0.5) AS "median_\1",
       coalesce(quantile_disc(COLUMNS('^(.*_around3000)$'), 0.5), 0) AS "median_\1",
       round(1000 * count(*) FILTER (rooms = 0) / count_ads) / 1000 AS share_studio,
       round(1000 * count(*) FILTER (is_apartment = 1) / count_ads) / 1000 AS share_apartment,
       round(1000 * count(*) FILTER (open_plan = 1) / count_ads) / 1000 AS share_open_plan,
       ntile(4) OVER (ORDER BY months_to_close, city)::INT AS sale_rank
FROM plausible_listings
WHERE city <> 'Velmorsk'
  AND (year(first_day_exposition) BETWEEN 2015 AND 2018 OR year(closed_on) BETWEEN 2015 AND 2018)
GROUP BY city
QUALIFY count_ads >= 70
