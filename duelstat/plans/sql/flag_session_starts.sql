-- Session openers and per-player session numbers over clean pings.
WITH p AS (
  SELECT id, user_id, ts, device_os,
         lag(ts) OVER (PARTITION BY user_id ORDER BY ts, id) AS prev
  FROM clean_events WHERE event_type = 'session_ping'),
f AS (
  SELECT *, CASE WHEN prev IS NULL OR ts - prev > 120 THEN 1 ELSE 0 END AS new_session FROM p)
SELECT id, user_id, ts, device_os, new_session,
       sum(new_session) OVER (PARTITION BY user_id ORDER BY ts, id
                              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)::BIGINT AS session_no
FROM f
