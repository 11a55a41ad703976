WITH decoded AS (
  SELECT rec_id, CASE WHEN json_valid(value) AND json_type(value::JSON) = 'OBJECT' THEN [value::JSON]
                      WHEN json_valid(value) AND json_type(value::JSON) = 'ARRAY' THEN json_extract(value::JSON, '$[*]')
                 END AS msgs
  FROM chat_msgs
), objs AS (
  SELECT rec_id, unnest(range(len(msgs))) AS pos, unnest(msgs) AS m FROM decoded WHERE msgs IS NOT NULL
), messages AS (
  SELECT rec_id, CAST(pos AS INTEGER) AS pos, json_extract_string(m, '$.id') AS id,
         json_extract_string(m, '$.chattext') AS chattext, json_extract_string(m, '$.agentcustind') AS agentcustind
  FROM objs WHERE json_type(m) = 'OBJECT'
), said AS (
  SELECT m.id, m.agentcustind = 'a' AS agent, r.kafka_ts,
         row_number() OVER (PARTITION BY m.id ORDER BY r.kafka_ts, r.kafka_partition, r.kafka_offset, r.rec_id, m.pos) AS n
  FROM messages m JOIN chat_msgs r USING (rec_id) WHERE m.id IS NOT NULL AND m.agentcustind IN ('a', 'c')
), turns AS (
  SELECT *, lag(agent) OVER (PARTITION BY id ORDER BY n) AS before FROM said
), waits AS (
  SELECT id, n, agent, (epoch_us(lead(kafka_ts) OVER (PARTITION BY id ORDER BY n)) - epoch_us(kafka_ts)) AS wait
  FROM turns WHERE before IS NULL OR before <> agent
)
SELECT id, count(wait) AS replies, arg_min(wait, n) / 1e6 AS first_wait_s, sum(wait) / (count(wait) * 1e6) AS mean_wait_s,
       max(wait) / 1e6 AS max_wait_s, count(*) > count(wait) AS unanswered
FROM waits WHERE NOT agent GROUP BY id
