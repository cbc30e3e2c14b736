-- with: experiment_contaminated_users
SELECT DISTINCT *
FROM ab_participants
WHERE user_id NOT IN (SELECT user_id FROM experiment_contaminated_users)
