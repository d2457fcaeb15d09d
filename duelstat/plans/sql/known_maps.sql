-- Map ids listed in the catalog.
SELECT DISTINCT map_id FROM map_catalog WHERE map_id IS NOT NULL
