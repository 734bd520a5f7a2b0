SELECT topic, partition_no, offset_no, count(*) OVER w AS copies,
       broker_time AS first_time, max(broker_time) OVER w AS last_time
FROM topic_messages WHERE payload IS NOT NULL
WINDOW w AS (PARTITION BY topic, payload)
QUALIFY copies > 1 AND row_number() OVER (w ORDER BY broker_time, partition_no, offset_no) = 1
