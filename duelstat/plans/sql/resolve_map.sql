-- The id of the map named Canyon.
SELECT 'Canyon' AS map_name, min(map_id) AS map_id FROM map_catalog_clean WHERE map_name = 'Canyon'
