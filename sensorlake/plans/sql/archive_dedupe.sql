-- One row per distinct reading: the earliest copy and the number of copies.
SELECT min(seq) AS seq, id, event_time, temperature, humidity,
       arg_min(received_at, seq) AS received_at,
       count(*) AS copies
FROM reading_archive
GROUP BY id, event_time, temperature, humidity
