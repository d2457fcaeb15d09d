-- Merged starts numbered per (player_a, player_b, map_id) by (ts, id).
SELECT id, player_a, player_b, map_id, ts,
       row_number() OVER (PARTITION BY player_a, player_b, map_id ORDER BY ts, id) AS seq
FROM collapse_starts
