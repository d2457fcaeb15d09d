-- Distinct players per day with a ping, with a finished match, or with either.
WITH seen AS (
  SELECT user_id, DATE '1970-01-01' + CAST(floor(ts / 86400) AS INTEGER) AS date, 'ping' AS source FROM clean_events WHERE event_type = 'session_ping'
  UNION ALL SELECT user_id, date, 'play' FROM build_player_matches)
SELECT date, count(DISTINCT user_id) AS active_players, count(DISTINCT user_id) FILTER (source = 'ping') AS pinging_players,
       count(DISTINCT user_id) FILTER (source = 'play') AS playing_players
FROM seen GROUP BY date
