-- Matches with the UTC date of the finish and the duration.
SELECT player_a, player_b, map_id, start_ts,
       DATE '1970-01-01' + CAST(floor(finish_ts / 86400) AS INTEGER) AS date,
       finish_ts - start_ts AS duration, outcome
FROM rebuild_matches
