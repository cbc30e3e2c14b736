-- with: cleaned_games
SELECT *, count(*) OVER (PARTITION BY game) AS group_size,
       row_number() OVER (PARTITION BY game) AS copy_no
FROM cleaned_games game
QUALIFY group_size > 1
