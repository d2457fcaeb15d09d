-- Starts and finishes naming an opponent other than the reporter.
SELECT id, ts, event_type, user_id, opponent_id, map_id, outcome
FROM extract_payload
WHERE event_type IN ('match_start', 'match_finish') AND opponent_id IS NOT NULL
  AND opponent_id <> user_id
