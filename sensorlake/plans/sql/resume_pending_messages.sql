-- Entries the group analytics-lookup must still read from its positions.
WITH latest AS (
  SELECT kafka_partition, committed_offset FROM (
    SELECT *, row_number() OVER (PARTITION BY kafka_partition
                                 ORDER BY committed_at DESC, committed_offset DESC) AS rn
    FROM consumer_offsets WHERE group_id = 'analytics-lookup'
  ) WHERE rn = 1
)
SELECT DISTINCT m.kafka_partition, m.kafka_offset, m.broker_ts
FROM sensor_messages m JOIN latest l USING (kafka_partition)
WHERE m.kafka_offset >= l.committed_offset
