WITH seen AS (
  SELECT topic, kafka_partition, kafka_offset, count(*) AS copies FROM chat_msgs GROUP BY ALL
), bounds AS (
  SELECT topic, kafka_partition, min(kafka_offset) AS lo, max(kafka_offset) AS hi FROM seen GROUP BY ALL
), every AS (
  SELECT topic, kafka_partition, unnest(range(lo, hi + 1)) AS kafka_offset FROM bounds
), counted AS (
  SELECT topic, kafka_partition, kafka_offset, coalesce(copies, 0) AS copies FROM every LEFT JOIN seen USING (topic, kafka_partition, kafka_offset)
), runs AS (
  SELECT *, kafka_offset - row_number() OVER (PARTITION BY topic, kafka_partition, copies ORDER BY kafka_offset) AS run FROM counted
)
SELECT topic, kafka_partition, min(kafka_offset) AS first_offset, max(kafka_offset) AS last_offset, copies
FROM runs GROUP BY topic, kafka_partition, copies, run
