-- Match counts per catalog map for the seven days ending at the latest active day.
SELECT c.map_name, a.date, a.match_cnt
FROM daily_map_activity AS a JOIN map_catalog_clean AS c ON c.map_id = a.map_id
WHERE a.date >= (SELECT max(date) FROM daily_map_activity) - 6
ORDER BY a.date, c.map_name
