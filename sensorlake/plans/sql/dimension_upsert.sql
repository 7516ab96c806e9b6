-- The dimension after applying its whole change log in lsn order.
WITH changes AS (
  SELECT DISTINCT * FROM device_type_log
), last AS (
  SELECT id, op, type_name FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY lsn DESC) AS rn FROM changes
  ) WHERE rn = 1
)
SELECT d.id, d.type_name FROM device_types d WHERE d.id NOT IN (SELECT id FROM last)
UNION ALL
SELECT id, type_name FROM last WHERE op IN ('c', 'u')
