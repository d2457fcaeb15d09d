-- Each start with each mirror: own map when known, else the mirror's (unvalidated).
WITH s AS (SELECT * FROM clean_events WHERE event_type = 'match_start')
SELECT s.id, s.user_id, s.opponent_id, s.ts,
       CASE WHEN (s.map_id IN (SELECT map_id FROM known_maps)) IS TRUE THEN s.map_id ELSE m.map_id END AS map_id
FROM s LEFT JOIN s AS m
  ON m.ts = s.ts AND m.user_id = s.opponent_id AND m.opponent_id = s.user_id
