-- Results of every pair of players over all maps.
SELECT player_a, player_b, count(*) AS matches, count(*) FILTER (outcome = 1) AS a_wins, count(*) FILTER (outcome = 0) AS b_wins,
       count(*) FILTER (outcome = 0.5) AS draws, count(DISTINCT map_id) AS maps
FROM rebuild_matches GROUP BY player_a, player_b
