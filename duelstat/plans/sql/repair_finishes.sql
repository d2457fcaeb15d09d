-- Each finish with each mirror: own map/outcome when valid, else from the mirror.
WITH f AS (SELECT * FROM clean_events WHERE event_type = 'match_finish')
SELECT f.id, f.user_id, f.opponent_id, f.ts,
       CASE WHEN (f.map_id IN (SELECT map_id FROM known_maps)) IS TRUE THEN f.map_id ELSE m.map_id END AS map_id,
       CASE WHEN f.outcome IN (0.0, 0.5, 1.0) THEN f.outcome ELSE 1.0 - m.outcome END AS outcome
FROM f LEFT JOIN f AS m
  ON m.ts = f.ts AND m.user_id = f.opponent_id AND m.opponent_id = f.user_id
