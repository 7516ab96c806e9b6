-- Byte-identical payloads at two or more offsets of one partition.
WITH entries AS (
  SELECT DISTINCT kafka_partition, kafka_offset, msg_value FROM sensor_messages WHERE msg_value IS NOT NULL
)
SELECT kafka_partition, msg_value, min(kafka_offset) AS first_offset, max(kafka_offset) AS last_offset,
       count(*) AS entry_count
FROM entries
GROUP BY 1, 2
HAVING count(*) > 1
