FROM ab_participants QUALIFY count(*) OVER (PARTITION BY user_id) = 1
