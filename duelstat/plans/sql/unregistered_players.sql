-- Players with sessions or matches but no registration.
WITH seen AS (
  SELECT user_id, 1 AS s, 0 AS m, session_start AS first_ts, session_end AS last_ts FROM sessions_by_user
  UNION ALL SELECT user_id, 0, 1, least(start_ts, finish_ts), greatest(start_ts, finish_ts) FROM build_player_matches)
SELECT user_id, sum(s) AS sessions, sum(m) AS matches, min(first_ts) AS first_ts, max(last_ts) AS last_ts
FROM seen WHERE user_id NOT IN (SELECT user_id FROM build_users) GROUP BY user_id
