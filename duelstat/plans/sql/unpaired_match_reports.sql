-- Merged starts and finishes that are not part of any reconstructed match.
SELECT 'start' AS kind, id, player_a, player_b, map_id, ts, CAST(NULL AS DOUBLE) AS outcome
FROM sequence_starts AS s
WHERE NOT EXISTS (SELECT 1 FROM rebuild_matches AS m
                  WHERE m.player_a = s.player_a AND m.player_b = s.player_b
                    AND m.map_id = s.map_id AND m.start_ts = s.ts)
UNION ALL
SELECT 'finish' AS kind, id, player_a, player_b, map_id, ts, outcome
FROM collapse_finishes AS f
WHERE f.map_id IS NULL OR NOT EXISTS (
  SELECT 1 FROM admit_finishes AS a
  WHERE a.player_a = f.player_a AND a.player_b = f.player_b AND a.map_id = f.map_id
    AND a.ts = f.ts AND a.id IS NOT DISTINCT FROM f.id AND a.outcome IS NOT DISTINCT FROM f.outcome)
