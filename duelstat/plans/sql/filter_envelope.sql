-- Raw events of the four known types with a timestamp and a user; payload unchecked.
SELECT id, ts, event_type, user_id, event_data
FROM game_events
WHERE event_type IN ('registration', 'session_ping', 'match_start', 'match_finish')
  AND ts IS NOT NULL AND user_id IS NOT NULL
