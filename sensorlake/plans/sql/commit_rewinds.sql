-- Commits that move a group's position in a partition backwards.
WITH ordered AS (
  SELECT group_id, kafka_partition, committed_at, committed_offset,
         lag(committed_offset) OVER (PARTITION BY group_id, kafka_partition
                                     ORDER BY committed_at, committed_offset) AS previous_offset
  FROM consumer_offsets
)
SELECT group_id, kafka_partition, committed_at, committed_offset, previous_offset,
       previous_offset - committed_offset AS rewound
FROM ordered
WHERE committed_offset < previous_offset
