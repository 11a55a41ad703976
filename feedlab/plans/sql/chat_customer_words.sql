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
), tokens AS (
  SELECT rec_id, pos, id, string_split(chattext, ' ') AS toks FROM messages
  WHERE agentcustind = 'c' AND chattext IS NOT NULL
), words AS (
  SELECT rec_id, pos, CAST(unnest(range(len(toks))) AS INTEGER) AS word_no, id, unnest(toks) AS chat FROM tokens
), stops AS (
  SELECT value AS stopword FROM stop_lines WHERE regexp_replace(value, '\A[\x00-\x20]+|[\x00-\x20]+\z', '', 'g') <> ''
), logged AS (
  SELECT id, chat FROM words w WHERE NOT EXISTS (SELECT 1 FROM stops s WHERE s.stopword = w.chat)
)
SELECT rec_id, pos, word_no, id, chat FROM words
