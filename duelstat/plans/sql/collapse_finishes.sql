-- Merged finishes with the outcome from player_a's side, keeping the smallest id.
WITH r AS (
  SELECT *, least(user_id, opponent_id) AS player_a, greatest(user_id, opponent_id) AS player_b
  FROM repair_finishes)
SELECT min(id) AS id, player_a, player_b, map_id, ts,
       CASE WHEN user_id = player_a THEN outcome ELSE 1.0 - outcome END AS outcome
FROM r
GROUP BY player_a, player_b, map_id, ts, CASE WHEN user_id = player_a THEN outcome ELSE 1.0 - outcome END
