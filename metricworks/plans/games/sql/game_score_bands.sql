-- with: game_catalog_prepare
SELECT 'user' AS score_kind, user_score_group AS score_group, count(*) AS game_count
FROM game_catalog_prepare GROUP BY user_score_group
UNION ALL
SELECT 'critic', critic_score_group, count(*)
FROM game_catalog_prepare GROUP BY critic_score_group
