-- Daily statistics of the map named Canyon, newest first.
SELECT date, avg_playtime, best_player_username, match_cnt
FROM map_stats
WHERE map_id = (SELECT min(map_id) FROM map_catalog_clean WHERE map_name = 'Canyon')
ORDER BY date DESC
