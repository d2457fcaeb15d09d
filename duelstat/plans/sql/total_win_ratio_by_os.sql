-- In-session win ratio per player and OS.
SELECT user_id, device_os, count(*) AS matches,
       sum(CASE WHEN outcome = 1.0 THEN 1 ELSE 0 END)::BIGINT AS wins,
       sum(CASE WHEN outcome = 1.0 THEN 1 ELSE 0 END)::DOUBLE / count(*) AS total_win_ratio
FROM build_player_match_sessions GROUP BY user_id, device_os
