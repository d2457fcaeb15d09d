-- Merged starts per ordered pair, map and second, keeping the smallest id.
SELECT min(id) AS id, least(user_id, opponent_id) AS player_a,
       greatest(user_id, opponent_id) AS player_b, map_id, ts
FROM repair_starts
GROUP BY least(user_id, opponent_id), greatest(user_id, opponent_id), map_id, ts
