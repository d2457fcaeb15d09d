-- Overall player report, longest playtime first.
SELECT username, country, fav_map, fav_map_win_ratio, total_playtime, total_win_ratio,
       avg_matches_per_session, registration_date
FROM user_stats_all
ORDER BY total_playtime DESC NULLS LAST, username
