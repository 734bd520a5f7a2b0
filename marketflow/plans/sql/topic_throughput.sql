WITH loads AS (
    SELECT topic, make_timestamp(epoch_us(broker_time))::DATE AS broker_date,
           epoch_us(broker_time) // 1000000 AS second_no, coalesce(octet_length(payload), 0) AS size,
           count(*) OVER (PARTITION BY topic, second_no) AS second_messages,
           sum(size) OVER (PARTITION BY topic, second_no) AS second_bytes,
           count(*) OVER (PARTITION BY topic, broker_date, partition_no) AS partition_messages
    FROM topic_messages
)
SELECT topic, broker_date, count(*) AS message_count, sum(size)::BIGINT AS payload_bytes,
       count(DISTINCT second_no) AS active_seconds, max(second_messages) AS peak_messages,
       max(second_bytes)::BIGINT AS peak_bytes,
       max(partition_messages) / count(*) AS fullest_partition_share
FROM loads GROUP BY ALL
