SELECT *, last_price / nullif(total_area, 0) AS price_per_m2,
       try(first_day_exposition + floor(days_exposition)::INT) AS closed_on
FROM flat_listings
QUALIFY total_area < quantile_disc(total_area, 0.99) OVER ()
    AND (rooms >= quantile_disc(rooms, 0.99) OVER ()) IS NOT TRUE
    AND (balcony >= quantile_disc(balcony, 0.99) OVER ()) IS NOT TRUE
    AND (ceiling_height <= quantile_disc(ceiling_height, 0.01) OVER ()) IS NOT TRUE
    AND (ceiling_height >= quantile_disc(ceiling_height, 0.99) OVER ()) IS NOT TRUE
