-- Sessions and their lengths per OS and start day.
SELECT device_os, DATE '1970-01-01' + CAST(floor(session_start / 86400) AS INTEGER) AS date, count(*) AS sessions, count(*) FILTER (duration = 0) AS single_ping,
       sum(duration) AS total_seconds, sum(duration)::DOUBLE / count(*) AS avg_seconds, max(duration) AS max_seconds
FROM sessions_by_user GROUP BY ALL
