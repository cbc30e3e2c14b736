-- with: cleaned_games
SELECT DISTINCT *,
       CASE WHEN user_score NOT BETWEEN 0 AND 10 THEN 'unknown' WHEN user_score >= 8 THEN 'high'
            WHEN user_score >= 3 THEN 'medium' ELSE 'low' END AS user_score_group,
       CASE WHEN critic_score NOT BETWEEN 0 AND 100 THEN 'unknown'
            WHEN critic_score >= 80 THEN 'high'
            WHEN critic_score >= 30 THEN 'medium' ELSE 'low' END AS critic_score_group
FROM cleaned_games
WHERE year_of_release BETWEEN 2000 AND 2013
