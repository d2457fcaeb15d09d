-- The profile of each registered player on every day a session of theirs ended or a match finished.
WITH ended AS (
  SELECT user_id, DATE '1970-01-01' + CAST(floor(session_end / 86400) AS INTEGER) AS date, duration FROM sessions_by_user),
days AS (
  SELECT user_id, date FROM ended UNION SELECT user_id, date FROM build_player_matches),
standing AS (
  SELECT d.user_id, d.date, m.map_id, count(*) AS n, count(*) FILTER (m.outcome = 1) AS won
  FROM days AS d JOIN build_player_matches AS m ON m.user_id = d.user_id AND m.date <= d.date GROUP BY ALL),
record AS (
  SELECT user_id, date, sum(n) AS n, sum(won) AS won, max(won / n) AS ratio,
         arg_min(map_id, (-won / n, map_id)) AS map_id
  FROM standing GROUP BY ALL)
SELECT d.user_id, d.date, lead(d.date) OVER (PARTITION BY d.user_id ORDER BY d.date) - 1 AS valid_to,
       (SELECT sum(e.duration) FROM ended AS e WHERE e.user_id = d.user_id AND e.date <= d.date) AS total_playtime,
       coalesce(r.n, 0) AS matches, coalesce(r.won / r.n, 0.0) AS total_win_ratio,
       (SELECT min(c.map_name) FROM map_catalog AS c WHERE c.map_id = r.map_id) AS fav_map, r.ratio AS fav_map_win_ratio
FROM days AS d LEFT JOIN record AS r USING (user_id, date)
WHERE d.date IS NOT NULL AND d.user_id IN (SELECT user_id FROM build_users)
