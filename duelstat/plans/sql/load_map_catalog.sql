-- The cleaned map dimension.
SELECT map_id, map_name FROM map_catalog_clean
