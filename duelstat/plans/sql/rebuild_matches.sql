-- The n-th start with the n-th admitted finish of each key; NULL maps never pair.
SELECT s.player_a, s.player_b, s.map_id, s.ts AS start_ts, f.ts AS finish_ts, f.outcome
FROM sequence_starts AS s JOIN admit_finishes AS f
  ON s.player_a = f.player_a AND s.player_b = f.player_b AND s.map_id = f.map_id AND s.seq = f.seq
