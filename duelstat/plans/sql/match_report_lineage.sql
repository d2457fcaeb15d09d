-- Each start and finish report with the matches that its repaired rows agree with.
WITH supports AS (
  SELECT DISTINCT r.id, 'match_start' AS event_type, m.*
  FROM repair_starts AS r JOIN rebuild_matches AS m
    ON m.player_a = least(r.user_id, r.opponent_id) AND m.player_b = greatest(r.user_id, r.opponent_id)
   AND m.map_id = r.map_id AND m.start_ts = r.ts
  UNION ALL
  SELECT DISTINCT r.id, 'match_finish', m.*
  FROM repair_finishes AS r JOIN rebuild_matches AS m
    ON m.player_a = least(r.user_id, r.opponent_id) AND m.player_b = greatest(r.user_id, r.opponent_id)
   AND m.map_id = r.map_id AND m.finish_ts = r.ts
   AND m.outcome IS NOT DISTINCT FROM CASE WHEN r.user_id = m.player_a THEN r.outcome ELSE 1 - r.outcome END)
SELECT e.id, e.event_type, e.user_id, e.ts, s.player_a, s.player_b, s.map_id, s.start_ts, s.finish_ts
FROM clean_events AS e LEFT JOIN supports AS s ON s.id IS NOT DISTINCT FROM e.id AND s.event_type = e.event_type
WHERE e.event_type IN ('match_start', 'match_finish')
