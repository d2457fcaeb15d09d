-- Player report by session OS for both OSes, longest playtime first.
SELECT username, country, fav_map, fav_map_win_ratio, total_playtime, total_win_ratio,
       avg_matches_per_session, registration_date
FROM user_stats_os WHERE device_os IN ('iOS', 'Android')
ORDER BY total_playtime DESC NULLS LAST, username
