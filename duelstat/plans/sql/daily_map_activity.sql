-- Mean match duration and match count per map and UTC finish day.
SELECT map_id, date, sum(duration)::DOUBLE / count(*) AS avg_playtime, count(*) AS match_cnt
FROM matches_dated WHERE date IS NOT NULL GROUP BY map_id, date
