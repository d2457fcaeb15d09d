-- Player matches with the player's session that contains the finish (inclusive).
SELECT p.user_id, p.opponent_id, p.map_id, p.start_ts, p.finish_ts, p.outcome,
       s.session_id, s.device_os
FROM build_player_matches AS p JOIN build_sessions AS s
  ON s.user_id = p.user_id AND p.finish_ts BETWEEN s.session_start AND s.session_end
