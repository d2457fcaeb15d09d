-- Registrations with a country, a known OS and a username not blank after trimming spaces.
SELECT id, ts, user_id, username, country, device_os
FROM extract_payload
WHERE event_type = 'registration' AND country IS NOT NULL AND device_os IN ('iOS', 'Android')
  AND username IS NOT NULL AND trim(username, ' ') <> ''
