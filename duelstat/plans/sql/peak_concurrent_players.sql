-- Every player-second online, counted per second and then per UTC date.
WITH seconds AS (
  SELECT unnest(generate_series(session_start, session_end)) AS ts FROM sessions_by_user),
per_second AS (
  SELECT ts, count(*) AS online, DATE '1970-01-01' + CAST(floor(ts / 86400) AS INTEGER) AS date
  FROM seconds GROUP BY ts)
SELECT date, max(online) AS peak_players, arg_min(ts, (-online, ts)) AS peak_ts, sum(online) / 86400.0::DOUBLE AS avg_players
FROM per_second GROUP BY date
