-- with: delivery_period_events, restaurant_values
WITH leaders AS (
    SELECT *
    FROM restaurant_values
    WHERE rest_id IS NOT NULL AND chain_name IS NOT NULL
    WINDOW city AS (PARTITION BY city_name ORDER BY ltv DESC, rest_id, chain_name, cuisine)
    QUALIFY row_number() OVER city <= 2
),
dishes AS (
    SELECT city_name, chain_name, dish_name, spicy, fish, meat,
           round(sum(earned), 2)::DECIMAL(18, 2) AS ltv
    FROM delivery_period_events sales JOIN leaders USING (city_name, rest_id, chain_name)
    WHERE sales.cuisine IS NOT DISTINCT FROM leaders.cuisine
      AND earned IS NOT NULL AND dish_name IS NOT NULL
    GROUP BY ALL
)
SELECT city_name, row_number() OVER menu::INT AS place, * EXCLUDE (city_name)
FROM dishes
WINDOW menu AS (PARTITION BY city_name ORDER BY ltv DESC, chain_name, dish_name, spicy, fish, meat)
QUALIFY place <= 5
