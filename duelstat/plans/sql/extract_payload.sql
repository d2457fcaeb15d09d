-- Typed payload fields: strings verbatim, scalars as JSON text, containers NULL.
WITH parsed AS (
  SELECT *, CASE WHEN json_valid(event_data) AND json_type(event_data) = 'OBJECT'
                 THEN event_data::JSON END AS p
  FROM dedup_earliest_by_id)
SELECT id, ts, event_type, user_id, event_data,
  CASE WHEN json_type(p, '$.username') = 'VARCHAR' THEN json_extract_string(p, '$.username')
       WHEN json_type(p, '$.username') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'BOOLEAN') THEN json_extract(p, '$.username')::VARCHAR END AS username,
  CASE WHEN json_type(p, '$.country') = 'VARCHAR' THEN json_extract_string(p, '$.country')
       WHEN json_type(p, '$.country') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'BOOLEAN') THEN json_extract(p, '$.country')::VARCHAR END AS country,
  CASE WHEN json_type(p, '$.device_os') = 'VARCHAR' THEN json_extract_string(p, '$.device_os')
       WHEN json_type(p, '$.device_os') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'BOOLEAN') THEN json_extract(p, '$.device_os')::VARCHAR END AS device_os,
  CASE WHEN json_type(p, '$.state') = 'VARCHAR' THEN json_extract_string(p, '$.state')
       WHEN json_type(p, '$.state') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'BOOLEAN') THEN json_extract(p, '$.state')::VARCHAR END AS state,
  CASE WHEN json_type(p, '$.opponent_id') = 'VARCHAR' THEN json_extract_string(p, '$.opponent_id')
       WHEN json_type(p, '$.opponent_id') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'BOOLEAN') THEN json_extract(p, '$.opponent_id')::VARCHAR END AS opponent_id,
  CASE WHEN json_type(p, '$.map_id') = 'VARCHAR' THEN json_extract_string(p, '$.map_id')
       WHEN json_type(p, '$.map_id') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'BOOLEAN') THEN json_extract(p, '$.map_id')::VARCHAR END AS map_id,
  CASE WHEN json_type(p, '$.outcome') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN json_extract(p, '$.outcome')::DOUBLE
       WHEN json_type(p, '$.outcome') = 'BOOLEAN'
         THEN CASE WHEN json_extract(p, '$.outcome')::BOOLEAN THEN 1.0 ELSE 0.0 END END AS outcome
FROM parsed
