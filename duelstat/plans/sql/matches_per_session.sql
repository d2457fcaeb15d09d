-- All matches times registration rows over sessions; NULL without sessions.
WITH u AS (SELECT user_id, count(*) AS registrations FROM build_users GROUP BY user_id),
m AS (SELECT user_id, count(*) AS matches FROM build_player_matches GROUP BY user_id),
s AS (SELECT user_id, count(*) AS sessions FROM sessions_by_user GROUP BY user_id)
SELECT u.user_id, coalesce(m.matches, 0) AS matches, u.registrations,
       coalesce(s.sessions, 0) AS sessions,
       coalesce(m.matches, 0)::DOUBLE * u.registrations / nullif(s.sessions, 0) AS avg_matches_per_session
FROM u LEFT JOIN m USING (user_id) LEFT JOIN s USING (user_id)
