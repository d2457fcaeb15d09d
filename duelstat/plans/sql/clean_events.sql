-- Valid events minus unrecoverable match reports (a NULL id is never removed).
SELECT *
FROM extract_payload AS e
WHERE ((event_type = 'registration' AND country IS NOT NULL AND device_os IN ('iOS', 'Android')
        AND username IS NOT NULL AND trim(username, ' ') <> '')
    OR (event_type = 'session_ping' AND state IN ('started', 'in_progress', 'ended')
        AND device_os IN ('iOS', 'Android'))
    OR (event_type IN ('match_start', 'match_finish') AND opponent_id IS NOT NULL
        AND opponent_id <> user_id)) IS TRUE
  AND NOT EXISTS (SELECT 1 FROM unrecoverable_finishes AS u WHERE u.id = e.id)
  AND NOT EXISTS (SELECT 1 FROM unrecoverable_starts AS u WHERE u.id = e.id)
