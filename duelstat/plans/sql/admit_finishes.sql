-- A running tally of each pair and map: a finish is admitted while no more finishes than starts have happened.
WITH timeline AS (
  SELECT player_a, player_b, map_id, ts, id, NULL AS outcome, 1 AS started, 0 AS finished FROM collapse_starts
  UNION ALL
  SELECT player_a, player_b, map_id, ts, id, outcome, 0, 1 FROM collapse_finishes),
tally AS (
  SELECT *, sum(started - finished) OVER (PARTITION BY player_a, player_b, map_id
                                          ORDER BY ts, finished, id, outcome ROWS UNBOUNDED PRECEDING) AS balance
  FROM timeline)
SELECT id, player_a, player_b, map_id, ts, outcome,
       row_number() OVER (PARTITION BY player_a, player_b, map_id ORDER BY ts, id, outcome) AS seq
FROM tally
WHERE finished = 1 AND balance >= 0
