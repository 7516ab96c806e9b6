-- Per (id, one-minute window): counts, mean temperature, exact median humidity.
SELECT id,
       to_timestamp(floor(epoch(event_time) / 60) * 60) AS window_start,
       to_timestamp(floor(epoch(event_time) / 60) * 60 + 60) AS window_end,
       count(*) AS reading_count,
       count(temperature) AS temperature_count,
       avg(temperature) AS avg_temperature,
       (quantile_disc(humidity, 0.5) - quantile_disc(-humidity, 0.5)) / 2 AS median_humidity
FROM reading_archive
WHERE event_time IS NOT NULL
GROUP BY 1, 2, 3
