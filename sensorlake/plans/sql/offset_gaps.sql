-- Holes between consecutive distinct offsets of each partition.
WITH offsets AS (
  SELECT DISTINCT kafka_partition, kafka_offset FROM sensor_messages
), pairs AS (
  SELECT kafka_partition, lag(kafka_offset) OVER (PARTITION BY kafka_partition ORDER BY kafka_offset) AS after_offset,
         kafka_offset AS next_offset
  FROM offsets
)
SELECT kafka_partition, after_offset, next_offset, next_offset - after_offset - 1 AS missing
FROM pairs
WHERE next_offset - after_offset > 1
