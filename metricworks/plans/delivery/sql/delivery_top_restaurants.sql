-- with: restaurant_values
SELECT city_name, row_number() OVER city::INT AS place, rest_id, chain_name, cuisine, ltv
FROM restaurant_values
WINDOW city AS (PARTITION BY city_name ORDER BY ltv DESC, rest_id, chain_name, cuisine)
QUALIFY place <= 3
