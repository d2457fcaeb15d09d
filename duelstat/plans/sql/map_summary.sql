-- All matches of each catalog map, and its distinct players.
WITH players AS (
  SELECT map_id, count(DISTINCT user_id) AS players FROM build_player_matches GROUP BY map_id),
played AS (
  SELECT map_id, count(*) AS matches, sum(duration)::DOUBLE / count(*) AS avg_duration,
         count(*) FILTER (outcome = 0.5)::DOUBLE / count(*) AS draw_share, min(date) AS first_date, max(date) AS last_date
  FROM matches_dated GROUP BY map_id)
SELECT c.map_id, c.map_name, coalesce(matches, 0) AS matches, coalesce(players, 0) AS players, avg_duration, draw_share, first_date, last_date
FROM load_map_catalog AS c LEFT JOIN played USING (map_id) LEFT JOIN players USING (map_id)
