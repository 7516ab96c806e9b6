-- One-hour statistics per id rolled up from one-minute partials.
WITH keyed AS (
  SELECT *, to_timestamp(floor(epoch(window_start) / 3600) * 3600) AS hour_start FROM window_partials
), sums AS (
  SELECT id, hour_start, count(*) AS partial_count,
         CAST(sum(reading_count) AS BIGINT) AS reading_count,
         sum(sum_temperature) AS sum_temperature
  FROM keyed GROUP BY 1, 2
), values AS (
  SELECT id, hour_start, unnest(humidities) AS h FROM keyed
), medians AS (
  SELECT id, hour_start, (quantile_disc(h, 0.5) - quantile_disc(-h, 0.5)) / 2 AS median_humidity
  FROM values GROUP BY 1, 2
)
SELECT id, hour_start, hour_start + INTERVAL 1 HOUR AS hour_end, partial_count, reading_count,
       sum_temperature,
       CASE WHEN reading_count <> 0 THEN sum_temperature / reading_count END AS avg_temperature,
       median_humidity
FROM sums LEFT JOIN medians USING (id, hour_start)
