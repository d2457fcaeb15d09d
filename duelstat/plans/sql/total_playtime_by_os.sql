-- Session count and seconds per player and session OS.
SELECT user_id, device_os, count(*) AS sessions, sum(duration)::BIGINT AS total_playtime
FROM sessions_by_user GROUP BY user_id, device_os
