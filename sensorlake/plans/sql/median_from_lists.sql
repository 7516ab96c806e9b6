-- Size, range and exact median of each stored humidity list on its own.
WITH values AS (
  SELECT partial_id, unnest(humidities) AS h FROM window_partials
), stats AS (
  SELECT partial_id, count(h) AS value_count, min(h) AS min_humidity, max(h) AS max_humidity,
         (quantile_disc(h, 0.5) - quantile_disc(-h, 0.5)) / 2 AS median_humidity
  FROM values GROUP BY 1
)
SELECT w.partial_id, coalesce(s.value_count, 0) AS value_count, s.min_humidity, s.max_humidity,
       s.median_humidity
FROM window_partials w LEFT JOIN stats s USING (partial_id)
