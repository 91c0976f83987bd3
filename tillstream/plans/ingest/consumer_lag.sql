SELECT topic_partition, next_offset, max(topic_offset) + 1 AS end_offset,
       count(*) FILTER (next_offset IS NULL OR topic_offset >= next_offset) AS waiting_messages,
       min(arrival_ts) FILTER (next_offset IS NULL OR topic_offset >= next_offset) AS waiting_since,
       CASE WHEN min(topic_offset) > next_offset THEN min(topic_offset) - next_offset
            WHEN count(topic_offset) > 0 THEN 0 END AS lost_offsets
FROM order_messages FULL JOIN {{writer_positions}} USING (topic_partition)
GROUP BY topic_partition, next_offset
