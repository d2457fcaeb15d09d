-- Earliest copy per id by (ts, event_type, user_id, event_data); NULL ids are one group.
SELECT id, ts, event_type, user_id, event_data
FROM (
  SELECT *, row_number() OVER (
      PARTITION BY id
      ORDER BY ts, event_type, user_id, event_data ASC NULLS FIRST) AS rn
  FROM filter_envelope)
WHERE rn = 1
