-- One row per clean registration.
SELECT id, user_id, username, country, device_os, ts
FROM clean_events WHERE event_type = 'registration'
