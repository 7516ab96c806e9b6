-- Consecutive distinct event times of an id more than 15 minutes apart.
WITH times AS (
  SELECT DISTINCT id, event_time FROM reading_archive
  WHERE id IS NOT NULL AND event_time IS NOT NULL
), pairs AS (
  SELECT id, lag(event_time) OVER (PARTITION BY id ORDER BY event_time) AS gap_start,
         event_time AS gap_end
  FROM times
)
SELECT id, gap_start, gap_end, CAST(epoch(gap_end) - epoch(gap_start) AS BIGINT) AS gap_seconds
FROM pairs
WHERE gap_start IS NOT NULL AND epoch(gap_end) - epoch(gap_start) > 900
