-- One name per catalog map id: the smallest in binary order.
SELECT map_id, min(map_name) AS map_name FROM map_catalog WHERE map_id IS NOT NULL GROUP BY map_id
