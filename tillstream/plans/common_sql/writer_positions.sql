-- Where the previous archive writer stands in each partition that it has committed.
SELECT topic_partition, next_offset FROM consumer_offsets WHERE group_id = 'raw-writer-v1'
QUALIFY row_number() OVER (PARTITION BY topic_partition ORDER BY committed_at DESC, next_offset DESC) = 1
