-- One overall profile per distinct (user_id, username, country), joined from the single statistics.
WITH profile AS (
  SELECT user_id, username, country, arg_min(ts, (ts, id)) AS registered
  FROM build_users GROUP BY ALL)
SELECT user_id, username, country, fav_map, fav_map_win_ratio, total_playtime, total_win_ratio,
       DATE '1970-01-01' + CAST(floor(registered / 86400) AS INTEGER) AS registration_date, avg_matches_per_session
FROM profile
LEFT JOIN favorite_map USING (user_id)
LEFT JOIN total_playtime USING (user_id)
LEFT JOIN total_win_ratio USING (user_id)
LEFT JOIN matches_per_session USING (user_id)
