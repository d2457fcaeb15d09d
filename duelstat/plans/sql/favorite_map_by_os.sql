-- Best in-session win ratio per player and OS, ties to the smallest map id.
SELECT r.user_id, r.device_os, r.map_id AS fav_map_id,
       (SELECT min(c.map_name) FROM map_catalog AS c WHERE c.map_id = r.map_id) AS fav_map,
       r.win_ratio AS fav_map_win_ratio
FROM (SELECT *, row_number() OVER (PARTITION BY user_id, device_os ORDER BY win_ratio DESC, map_id) AS rn
      FROM map_win_ratios_by_os) AS r
WHERE rn = 1
