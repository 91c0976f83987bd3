SELECT topic_partition, topic_offset, value FROM order_messages
