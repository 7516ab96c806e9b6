-- Dimension rows with a repeated id, a missing name or a name shared by ids.
WITH r AS (
  SELECT id, type_name, lower(regexp_replace(type_name, '^\s+|\s+$', '', 'g')) AS norm FROM device_types
), ids AS (
  SELECT id, count(*) AS n FROM r GROUP BY id
), names AS (
  SELECT norm, count(DISTINCT id) AS k FROM r WHERE norm IS NOT NULL GROUP BY norm
)
SELECT r.id, r.type_name, 'duplicate_id' AS issue FROM r JOIN ids USING (id) WHERE ids.n > 1
UNION ALL
SELECT id, type_name, 'missing_name' FROM r
WHERE type_name IS NULL OR regexp_replace(type_name, '^\s+|\s+$', '', 'g') = ''
UNION ALL
SELECT r.id, r.type_name, 'shared_name' FROM r JOIN names USING (norm) WHERE names.k > 1
