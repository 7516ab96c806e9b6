-- Snapshot results over the archive: nulls skipped, half-even rounding of the
-- binary value, left join.
WITH stats AS (
  SELECT id,
         to_timestamp(floor(epoch(event_time) / 60) * 60 + 60) AS window_end,
         avg(temperature) AS mean,
         (quantile_disc(humidity, 0.5) - quantile_disc(-humidity, 0.5)) / 2 AS med
  FROM reading_archive
  WHERE event_time IS NOT NULL
  GROUP BY 1, 2
)
SELECT printf('%02d:%02d', (CAST(epoch(window_end) AS BIGINT) % 86400) // 3600,
              (CAST(epoch(window_end) AS BIGINT) % 3600) // 60) AS window_time,
       d.type_name,
       printf('%.2f', coalesce(mean, 0.0))::DOUBLE AS avg_temperature,
       printf('%.2f', coalesce(med, 0.0))::DOUBLE AS median_humidity
FROM stats LEFT JOIN device_types d ON stats.id = d.id
