-- Win ratio per registered player and map.
SELECT user_id, map_id, count(*) AS matches,
       sum(CASE WHEN outcome = 1.0 THEN 1 ELSE 0 END)::DOUBLE / count(*) AS win_ratio
FROM build_player_matches
WHERE user_id IN (SELECT user_id FROM build_users)
GROUP BY user_id, map_id
