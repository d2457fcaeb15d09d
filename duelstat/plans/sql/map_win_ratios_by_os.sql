-- Win ratio per player, session OS and map over in-session matches.
SELECT user_id, device_os, map_id, count(*) AS matches,
       sum(CASE WHEN outcome = 1.0 THEN 1 ELSE 0 END)::DOUBLE / count(*) AS win_ratio
FROM build_player_match_sessions GROUP BY user_id, device_os, map_id
