-- Sessions with a dense global id ordered by (user_id, session_start).
SELECT row_number() OVER (ORDER BY user_id, session_start) AS session_id,
       user_id, device_os, session_start, session_end, duration
FROM sessions_by_user
