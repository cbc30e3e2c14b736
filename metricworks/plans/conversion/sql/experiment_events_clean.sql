-- with: distinct_actions, actions_per_user
SELECT *
FROM distinct_actions
WHERE user_id IN (SELECT user_id FROM actions_per_user WHERE is_ordinary)
