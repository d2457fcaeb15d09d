-- Each finish with a valid outcome against all its mirrors with one.
WITH finishes AS (
  SELECT row_number() OVER () AS n, user_id, opponent_id, ts, outcome FROM clean_events
  WHERE event_type = 'match_finish' AND outcome IN (0, 0.5, 1)),
checked AS (
  SELECT f.n, f.user_id, f.outcome, bool_or(m.outcome = 1 - f.outcome) AS agreed
  FROM finishes AS f JOIN finishes AS m ON m.user_id = f.opponent_id AND m.opponent_id = f.user_id AND m.ts = f.ts
  GROUP BY f.n, f.user_id, f.outcome)
SELECT user_id, count(*) AS checked_results, count(*) FILTER (NOT agreed) AS disputed_results,
       count(*) FILTER (NOT agreed AND outcome = 1) AS disputed_wins,
       count(*) FILTER (NOT agreed)::DOUBLE / count(*) AS disputed_share
FROM checked GROUP BY user_id
