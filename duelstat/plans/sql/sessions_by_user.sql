-- One row per player session.
SELECT user_id, session_no, min(device_os) AS device_os, min(ts) AS session_start,
       max(ts) AS session_end, max(ts) - min(ts) AS duration
FROM flag_session_starts
GROUP BY user_id, session_no
