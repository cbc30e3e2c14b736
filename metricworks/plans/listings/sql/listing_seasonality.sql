-- with: plausible_listings
WITH listings AS (
    FROM plausible_listings
    WHERE settlement_type = 'town' AND year(first_day_exposition) BETWEEN 2015 AND 2018
      AND year(closed_on) BETWEEN 2015 AND 2018
),
opened AS (
    SELECT month(first_day_exposition)::INT AS month_number, count(*) AS ads_opened,
           dense_rank() OVER (ORDER BY ads_opened DESC)::INT AS rank_opened,
           avg(price_per_m2) AS avg_price_per_m2_opened, avg(total_area) AS avg_area_opened
    FROM listings GROUP BY month_number
),
closed AS (
    SELECT month(closed_on)::INT AS month_number, count(*) AS ads_closed,
           dense_rank() OVER (ORDER BY ads_closed DESC)::INT AS rank_closed,
           avg(price_per_m2) AS avg_price_per_m2_closed, avg(total_area) AS avg_area_closed
    FROM listings GROUP BY month_number
)
SELECT month_number, monthname(make_date(2000, month_number, 1)) AS month_name,
       * EXCLUDE (month_number)
FROM opened FULL JOIN closed USING (month_number)
