-- Best win ratio per registered player, ties to the smallest map id, with the map name.
SELECT r.user_id, r.map_id AS fav_map_id,
       (SELECT min(c.map_name) FROM map_catalog AS c WHERE c.map_id = r.map_id) AS fav_map,
       r.win_ratio AS fav_map_win_ratio
FROM (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY win_ratio DESC, map_id) AS rn
      FROM map_win_ratios) AS r
WHERE rn = 1
