-- with: plausible_listings
WITH sold AS (
    SELECT *, if(city = 'Velmorsk', 'main_city', 'province') AS region
    FROM plausible_listings
    LEFT JOIN (
        VALUES ('month', 1, 30), ('quarter', 31, 90), ('half_year', 91, 180),
               ('longer', nextafter(180e0, 181e0), 'infinity'::DOUBLE)
    ) segments (segment, shortest, longest) ON days_exposition BETWEEN shortest AND longest
    WHERE settlement_type = 'town' AND year(first_day_exposition) BETWEEN 2015 AND 2018
      AND days_exposition IS NOT NULL
)
SELECT region, segment, count(*) AS count_ads,
       round(100 * count_ads / sum(count_ads) OVER (PARTITION BY region)) / 100 AS share_in_region,
       avg(price_per_m2) AS avg_price_per_m2, avg(total_area) AS avg_total_area,
       avg(living_area) AS avg_living_area, avg(total_area) FILTER (rooms = 0) AS avg_studio_area,
       avg(ceiling_height) AS avg_ceiling_height, avg(airports_nearest / 1000) AS avg_airport_km,
       quantile_disc(COLUMNS('^(rooms|balcony|floor.*|.*_around3000)$'), 0.5) AS "median_\1",
       round(1000 * count(*) FILTER (rooms = 0) / count_ads) / 1000 AS share_studio,
       round(1000 * count(*) FILTER (is_apartment = 1) / count_ads) / 1000 AS share_apartment,
       round(1000 * count(*) FILTER (open_plan = 1) / count_ads) / 1000 AS share_open_plan
FROM sold
GROUP BY region, segment
