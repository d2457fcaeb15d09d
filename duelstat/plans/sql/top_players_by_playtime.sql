-- The hundred registered players with the longest playtime.
SELECT row_number() OVER (ORDER BY t.total_playtime DESC, user_id) AS rank, user_id, r.username, r.country, t.total_playtime
FROM registered_users AS r JOIN total_playtime AS t USING (user_id) ORDER BY rank LIMIT 100
