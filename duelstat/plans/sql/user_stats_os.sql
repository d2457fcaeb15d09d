-- One profile per registered player and session OS; NULL OS for players without sessions.
WITH r AS (SELECT * FROM registered_users),
os AS (SELECT DISTINCT user_id, device_os FROM sessions_by_user),
base AS (SELECT r.*, os.device_os FROM r LEFT JOIN os USING (user_id))
SELECT b.user_id, b.device_os, b.username, b.country,
  f.fav_map, f.fav_map_win_ratio,
  (SELECT sum(duration)::BIGINT FROM sessions_by_user AS s
    WHERE s.user_id = b.user_id AND s.device_os = b.device_os) AS total_playtime,
  t.total_win_ratio,
  DATE '1970-01-01' + CAST(floor(b.registration_ts / 86400) AS INTEGER) AS registration_date,
  m.avg_matches_per_session
FROM base AS b
LEFT JOIN favorite_map_by_os AS f ON f.user_id = b.user_id AND f.device_os = b.device_os
LEFT JOIN total_win_ratio_by_os AS t ON t.user_id = b.user_id AND t.device_os = b.device_os
LEFT JOIN matches_per_session_by_os AS m ON m.user_id = b.user_id AND m.device_os = b.device_os
