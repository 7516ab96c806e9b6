-- Sorted temperature and humidity lists of each (id, one-minute window).
SELECT id,
       to_timestamp(floor(epoch(event_time) / 60) * 60) AS window_start,
       count(*) AS reading_count,
       coalesce(list_sort(list(temperature) FILTER (WHERE temperature IS NOT NULL)), []::DOUBLE[]) AS temperatures,
       coalesce(list_sort(list(humidity) FILTER (WHERE humidity IS NOT NULL)), []::DOUBLE[]) AS humidities
FROM reading_archive
WHERE event_time IS NOT NULL
GROUP BY 1, 2
