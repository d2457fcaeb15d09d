-- In-session matches per session for each player and session OS.
WITH s AS (SELECT user_id, device_os, count(*) AS sessions FROM sessions_by_user GROUP BY 1, 2),
m AS (SELECT user_id, device_os, count(*) AS matches FROM build_player_match_sessions GROUP BY 1, 2)
SELECT s.user_id, s.device_os, coalesce(m.matches, 0) AS matches, s.sessions,
       coalesce(m.matches, 0)::DOUBLE / s.sessions AS avg_matches_per_session
FROM s LEFT JOIN m USING (user_id, device_os)
