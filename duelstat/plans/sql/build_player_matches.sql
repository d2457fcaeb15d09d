-- Every match from each player's side, with the UTC finish date.
SELECT player_a AS user_id, player_b AS opponent_id, map_id, start_ts, finish_ts, outcome,
       DATE '1970-01-01' + CAST(floor(finish_ts / 86400) AS INTEGER) AS date
FROM rebuild_matches
UNION ALL
SELECT player_b, player_a, map_id, start_ts, finish_ts,
       CASE WHEN outcome = 1.0 THEN 0.0 WHEN outcome = 0.0 THEN 1.0 ELSE 0.5 END,
       DATE '1970-01-01' + CAST(floor(finish_ts / 86400) AS INTEGER)
FROM rebuild_matches
