-- Players by registration date, and those of them active on each later date.
WITH cohort AS (
  SELECT user_id, DATE '1970-01-01' + CAST(floor(min(ts) / 86400) AS INTEGER) AS registration_date
  FROM build_users GROUP BY user_id),
active AS (
  SELECT user_id, DATE '1970-01-01' + CAST(floor(ts / 86400) AS INTEGER) AS date FROM clean_events WHERE event_type = 'session_ping'
  UNION
  SELECT user_id, date FROM build_player_matches),
sizes AS (SELECT registration_date, count(*) AS cohort_size FROM cohort GROUP BY registration_date)
SELECT registration_date, date - registration_date AS days_since, any_value(cohort_size) AS cohort_size,
       count(*) AS active_players, count(*)::DOUBLE / any_value(cohort_size) AS retention
FROM cohort JOIN active USING (user_id) JOIN sizes USING (registration_date)
WHERE date >= registration_date GROUP BY ALL
