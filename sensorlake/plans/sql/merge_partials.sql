-- Final statistics per (id, window) merged from all stored partials.
WITH sums AS (
  SELECT id, window_start, window_end, count(*) AS partial_count,
         CAST(sum(reading_count) AS BIGINT) AS reading_count,
         sum(sum_temperature) AS sum_temperature
  FROM window_partials GROUP BY 1, 2, 3
), values AS (
  SELECT id, window_start, window_end, unnest(humidities) AS h FROM window_partials
), medians AS (
  SELECT id, window_start, window_end,
         (quantile_disc(h, 0.5) - quantile_disc(-h, 0.5)) / 2 AS median_humidity
  FROM values GROUP BY 1, 2, 3
)
SELECT id, window_start, window_end, partial_count, reading_count, sum_temperature,
       CASE WHEN reading_count <> 0 THEN sum_temperature / reading_count END AS avg_temperature,
       median_humidity
FROM sums LEFT JOIN medians USING (id, window_start, window_end)
