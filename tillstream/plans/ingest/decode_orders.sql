SELECT source.topic_partition AS topic_partition, source.topic_offset AS topic_offset,
       if(reject_reason IS NULL,
          COLUMNS(['order_id', 'user_id', 'item_id', 'category', 'quantity', 'unit_price', 'event_time']),
          NULL) AS "\0",
       reject_reason
FROM {{decoded order_messages}}
