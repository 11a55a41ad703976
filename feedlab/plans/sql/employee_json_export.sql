WITH el AS (
  SELECT line_id, file_name, line_no, regexp_replace(value, '\r\z', '') AS text FROM emp_lines
), econtent AS (
  SELECT * FROM el WHERE regexp_replace(text, '\A[\x00-\x20]+|[\x00-\x20]+\z', '', 'g') <> ''
), eheads AS (
  SELECT file_name, min(line_no) AS head_no FROM econtent GROUP BY file_name
), etok AS (
  SELECT e.line_id, list_transform(regexp_extract_all(e.text || ',', '("(?:[^"]|"")*"|[^,"]*),', 1), lambda v: CASE WHEN v = '' THEN NULL WHEN length(v) >= 2 AND v LIKE '"%"' THEN replace(v[2:-2], '""', '"') ELSE v END) AS tok FROM econtent e JOIN eheads h USING (file_name) WHERE e.line_no <> h.head_no
)
SELECT line_id, tok[1] AS name, tok[2] AS city, TRY_CAST(tok[3] AS DOUBLE) AS amt FROM etok
