-- Overall win ratio per registered player; 0.0 without matches.
SELECT u.user_id,
       (SELECT count(*) FROM build_player_matches AS p WHERE p.user_id = u.user_id) AS matches,
       (SELECT count(*) FROM build_player_matches AS p WHERE p.user_id = u.user_id AND p.outcome = 1.0) AS wins,
       coalesce((SELECT sum(CASE WHEN outcome = 1.0 THEN 1 ELSE 0 END)::DOUBLE / count(*)
                 FROM build_player_matches AS p WHERE p.user_id = u.user_id), 0.0) AS total_win_ratio
FROM (SELECT DISTINCT user_id FROM build_users) AS u
