-- Validity intervals of every version of every id.
WITH changes AS (
  SELECT DISTINCT * FROM device_type_log
), chained AS (
  SELECT *, lead(changed_at) OVER (PARTITION BY id ORDER BY lsn) AS valid_to FROM changes
), firsts AS (
  SELECT id, changed_at AS first_change FROM (
    SELECT id, changed_at, row_number() OVER (PARTITION BY id ORDER BY lsn) AS rn FROM changes
  ) WHERE rn = 1
)
SELECT d.id, d.type_name, CAST(NULL AS BIGINT) AS lsn, CAST(NULL AS TIMESTAMPTZ) AS valid_from,
       f.first_change AS valid_to
FROM device_types d LEFT JOIN firsts f USING (id)
UNION ALL
SELECT id, type_name, lsn, changed_at AS valid_from, valid_to FROM chained WHERE op IN ('c', 'u')
