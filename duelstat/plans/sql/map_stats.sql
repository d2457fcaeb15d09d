-- Daily map activity with the cumulative best player's name.
SELECT a.map_id, a.date, a.avg_playtime, c.best_player_username, a.match_cnt
FROM daily_map_activity AS a
LEFT JOIN cumulative_best_player AS c ON c.map_id = a.map_id AND c.date = a.date
