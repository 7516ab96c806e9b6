-- Stored partials of each window against the archive's readings.
WITH counts AS (
  SELECT id, window_start, window_end, count(*) AS partial_count,
         sum(reading_count)::BIGINT AS stored_count, sum(sum_temperature) AS stored_sum
  FROM archive_partials GROUP BY ALL
), medians AS (
  SELECT id, window_start, window_end, median(h) AS stored_median
  FROM (SELECT id, window_start, window_end, unnest(humidities) AS h FROM archive_partials)
  GROUP BY ALL
), archive AS (
  SELECT id, time_bucket(INTERVAL 1 MINUTE, event_time) AS window_start, count(*) AS archive_count,
         coalesce(sum(temperature), 0.0) AS archive_sum, median(humidity) AS archive_median
  FROM reading_archive WHERE event_time IS NOT NULL GROUP BY ALL
), stored AS (
  SELECT c.*, m.stored_median FROM counts c LEFT JOIN medians m
  ON c.id IS NOT DISTINCT FROM m.id AND c.window_start = m.window_start AND c.window_end = m.window_end
)
SELECT coalesce(s.id, a.id) AS id,
       coalesce(s.window_start, a.window_start) AS window_start,
       coalesce(s.window_end, a.window_start + INTERVAL 1 MINUTE) AS window_end,
       coalesce(partial_count, 0) AS partial_count, stored_count, archive_count,
       stored_sum, archive_sum, stored_median, archive_median,
       CASE WHEN archive_count IS NULL THEN 'partials_only'
            WHEN stored_count IS NULL THEN 'readings_only'
            WHEN stored_count = archive_count AND abs(stored_sum - archive_sum) <= 0.001
                 AND (abs(stored_median - archive_median) <= 0.001 OR (stored_median IS NULL AND archive_median IS NULL))
            THEN 'equal' ELSE 'different' END AS status
FROM stored s FULL JOIN archive a
ON coalesce(s.id, -1) = coalesce(a.id, -1) AND s.window_start = a.window_start
