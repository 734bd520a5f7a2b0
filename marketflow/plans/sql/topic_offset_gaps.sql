SELECT topic, partition_no, lag(offset_no) OVER w + 1 AS first_missing,
       offset_no - 1 AS last_missing, offset_no - first_missing AS missing_count,
       lag(broker_time) OVER w AS time_before, broker_time AS time_after
FROM topic_messages
WINDOW w AS (PARTITION BY topic, partition_no ORDER BY offset_no)
QUALIFY missing_count > 0
