-- Sessions by start day and matches by finish day, per player.
WITH done AS (
  SELECT user_id, DATE '1970-01-01' + CAST(floor(session_start / 86400) AS INTEGER) AS date, 1 AS s, duration AS p, 0 AS m, 0 AS w FROM sessions_by_user
  UNION ALL SELECT user_id, date, 0, 0, 1, CASE WHEN outcome = 1 THEN 1 ELSE 0 END FROM build_player_matches)
SELECT user_id, date, sum(s) AS sessions, sum(p) AS playtime, sum(m) AS matches, sum(w) AS wins FROM done GROUP BY user_id, date
