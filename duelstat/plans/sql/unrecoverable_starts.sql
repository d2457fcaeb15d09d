-- Starts without a known map whose mirror has no known map either.
WITH s AS (
  SELECT *, (map_id IN (SELECT map_id FROM known_maps)) IS TRUE AS good
  FROM valid_match_reports WHERE event_type = 'match_start')
SELECT id, ts, user_id, opponent_id
FROM s
WHERE NOT good AND NOT EXISTS (
  SELECT 1 FROM s AS m
  WHERE m.good AND m.ts = s.ts AND m.user_id = s.opponent_id AND m.opponent_id = s.user_id)
