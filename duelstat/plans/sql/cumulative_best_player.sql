-- Per map-day: best win ratio over all player rows of the map up to that day.
WITH cum AS (
  SELECT d.map_id, d.date, p.user_id,
         sum(CASE WHEN p.outcome = 1.0 THEN 1 ELSE 0 END)::DOUBLE / count(*) AS ratio
  FROM daily_map_activity AS d JOIN build_player_matches AS p
    ON p.map_id = d.map_id AND p.date <= d.date
  GROUP BY d.map_id, d.date, p.user_id),
best AS (
  SELECT *, row_number() OVER (PARTITION BY map_id, date ORDER BY ratio DESC, user_id) AS rn FROM cum)
SELECT b.map_id, b.date, b.user_id AS best_user_id, b.ratio AS best_ratio,
       r.username AS best_player_username
FROM best AS b LEFT JOIN registered_users AS r ON r.user_id = b.user_id
WHERE b.rn = 1
