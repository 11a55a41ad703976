SELECT topic, value, count(*) AS copies,
       arg_min(kafka_partition, (kafka_partition, kafka_offset)) AS first_partition,
       min((kafka_partition, kafka_offset))[2] AS first_offset,
       arg_max(kafka_partition, (kafka_partition, kafka_offset)) AS last_partition,
       max((kafka_partition, kafka_offset))[2] AS last_offset
FROM chat_msgs
GROUP BY topic, value
HAVING count(*) > 1
