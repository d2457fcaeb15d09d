-- Pings with a known state and a known OS.
SELECT id, ts, user_id, state, device_os
FROM extract_payload
WHERE event_type = 'session_ping' AND state IN ('started', 'in_progress', 'ended')
  AND device_os IN ('iOS', 'Android')
