-- Per registered player: registration rows and the earliest registration by (ts, id).
SELECT user_id, count(*) AS registrations,
       arg_min(username, (ts, id)) AS username, arg_min(country, (ts, id)) AS country,
       min(ts) AS registration_ts
FROM build_users GROUP BY user_id
