-- Per group and partition: latest position, end of log and unread entries.
WITH latest AS (
  SELECT group_id, kafka_partition, committed_offset, committed_at AS last_commit_at FROM (
    SELECT *, row_number() OVER (PARTITION BY group_id, kafka_partition
                                 ORDER BY committed_at DESC, committed_offset DESC) AS rn
    FROM consumer_offsets
  ) WHERE rn = 1
), offsets AS (
  SELECT DISTINCT kafka_partition, kafka_offset FROM sensor_messages
), ends AS (
  SELECT kafka_partition, max(kafka_offset) + 1 AS end_offset FROM offsets GROUP BY 1
)
SELECT l.group_id, l.kafka_partition, l.committed_offset, l.last_commit_at, e.end_offset,
       (SELECT count(*) FROM offsets o
        WHERE o.kafka_partition = l.kafka_partition AND o.kafka_offset >= l.committed_offset) AS lag
FROM latest l LEFT JOIN ends e USING (kafka_partition)
