-- Session seconds per player.
SELECT user_id, sum(duration)::BIGINT AS total_playtime FROM sessions_by_user GROUP BY user_id
