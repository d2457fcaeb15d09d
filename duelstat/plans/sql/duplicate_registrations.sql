-- Players with more than one registration row.
SELECT user_id, count(*) AS registrations, count(DISTINCT (username, country)) AS profiles, min(ts) AS first_ts, max(ts) AS last_ts
FROM build_users GROUP BY user_id HAVING count(*) > 1
