-- Lookup results over the archive: zero defaults, half-up rounding, inner join.
WITH readings AS (
  SELECT coalesce(id, 0) AS id, event_time,
         coalesce(temperature, 0.0) AS temperature, coalesce(humidity, 0.0) AS humidity
  FROM reading_archive
  WHERE event_time IS NOT NULL
), stats AS (
  SELECT id,
         to_timestamp(floor(epoch(event_time) / 60) * 60 + 60) AS window_end,
         avg(temperature) AS mean,
         (quantile_disc(humidity, 0.5) - quantile_disc(-humidity, 0.5)) / 2 AS med
  FROM readings
  GROUP BY 1, 2
)
SELECT printf('%02d:%02d', (CAST(epoch(window_end) AS BIGINT) % 86400) // 3600,
              (CAST(epoch(window_end) AS BIGINT) % 3600) // 60) AS "time",
       d.type_name,
       floor(mean * 100 + 0.5) / 100 AS avg_temperature,
       floor(med * 100 + 0.5) / 100 AS median_humidity
FROM stats JOIN device_types d ON stats.id = d.id
