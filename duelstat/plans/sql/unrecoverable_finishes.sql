-- Bad finishes (unknown map or invalid outcome) without a fully valid mirror.
WITH f AS (
  SELECT *, (map_id IN (SELECT map_id FROM known_maps)) IS TRUE
            AND (outcome IN (0.0, 0.5, 1.0)) IS TRUE AS good
  FROM valid_match_reports WHERE event_type = 'match_finish')
SELECT id, ts, user_id, opponent_id
FROM f
WHERE NOT good AND NOT EXISTS (
  SELECT 1 FROM f AS m
  WHERE m.good AND m.ts = f.ts AND m.user_id = f.opponent_id AND m.opponent_id = f.user_id)
