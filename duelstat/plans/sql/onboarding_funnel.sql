-- How far each registered player gets, step by step, counted per country.
WITH opened AS (
  SELECT r.user_id, r.country, r.registration_ts AS since, min(s.session_start) AS session
  FROM registered_users AS r LEFT JOIN sessions_by_user AS s ON s.user_id = r.user_id AND s.session_start >= r.registration_ts
  GROUP BY ALL),
reached AS (
  SELECT o.user_id, o.country, o.since, o.session, min(p.finish_ts) AS match, min(p.finish_ts) FILTER (p.outcome = 1) AS win
  FROM opened AS o LEFT JOIN build_player_matches AS p ON p.user_id = o.user_id AND p.finish_ts >= o.session
  GROUP BY ALL),
steps AS (
  SELECT country, 'registered' AS step, 0 AS took FROM reached
  UNION ALL SELECT country, 'session', session - since FROM reached
  UNION ALL SELECT country, 'match', match - since FROM reached
  UNION ALL SELECT country, 'win', win - since FROM reached)
SELECT country, step, count(took) AS players, count(took)::DOUBLE / count(*) AS share, median(took)::DOUBLE AS median_seconds
FROM steps GROUP BY country, step
