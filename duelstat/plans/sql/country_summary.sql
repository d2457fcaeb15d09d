-- Registered players under the country of their earliest registration.
SELECT r.country, count(*) AS players, count(*) FILTER (w.matches > 0) AS playing_players,
       coalesce(sum(t.total_playtime), 0) AS total_playtime, CASE WHEN sum(w.matches) > 0 THEN sum(w.wins)::DOUBLE / sum(w.matches) END AS win_ratio
FROM registered_users AS r LEFT JOIN total_playtime AS t USING (user_id) LEFT JOIN total_win_ratio AS w USING (user_id)
GROUP BY r.country
