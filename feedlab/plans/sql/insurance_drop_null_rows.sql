WITH cl AS (
  SELECT line_id, file_name, line_no, regexp_replace(value, '\r\z', '') AS text FROM feed_lines
), content AS (
  SELECT * FROM cl WHERE regexp_replace(text, '\A[\x00-\x20]+|[\x00-\x20]+\z', '', 'g') <> ''
), heads AS (
  SELECT file_name, min(line_no) AS head_no FROM content GROUP BY file_name
), tk AS (
  SELECT c.line_id, list_transform(regexp_extract_all(c.text || ',', '("(?:[^"]|"")*"|[^,"]*),', 1), lambda v: CASE WHEN v = '' THEN NULL WHEN length(v) >= 2 AND v LIKE '"%"' THEN replace(v[2:-2], '""', '"') ELSE v END) AS tok FROM content c JOIN heads h USING (file_name) WHERE c.line_no <> h.head_no
), s2 AS (
  SELECT line_id, (CASE WHEN regexp_full_match(tok[1], '[+-]?[0-9]+') THEN TRY_CAST(tok[1] AS INTEGER) END) AS IssuerId, (CASE WHEN regexp_full_match(tok[2], '[+-]?[0-9]+') THEN TRY_CAST(tok[2] AS INTEGER) END) AS IssuerId2, (CASE WHEN regexp_full_match(tok[3], '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(tok[3] AS DATE) END) AS BusinessDate, tok[4] AS StateCode, tok[5] AS SourceName, tok[6] AS NetworkName, tok[7] AS NetworkURL, (CASE WHEN regexp_full_match(tok[8], '[+-]?[0-9]+') THEN TRY_CAST(tok[8] AS INTEGER) END) AS custnum, tok[9] AS MarketCoverage, tok[10] AS DentalOnlyPlan FROM tk
  WHERE len(tok) = 10 AND (tok[1] IS NULL OR (CASE WHEN regexp_full_match(tok[1], '[+-]?[0-9]+') THEN TRY_CAST(tok[1] AS INTEGER) END) IS NOT NULL) AND (tok[2] IS NULL OR (CASE WHEN regexp_full_match(tok[2], '[+-]?[0-9]+') THEN TRY_CAST(tok[2] AS INTEGER) END) IS NOT NULL) AND (tok[3] IS NULL OR (CASE WHEN regexp_full_match(tok[3], '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(tok[3] AS DATE) END) IS NOT NULL) AND (tok[8] IS NULL OR (CASE WHEN regexp_full_match(tok[8], '[+-]?[0-9]+') THEN TRY_CAST(tok[8] AS INTEGER) END) IS NOT NULL)
)
SELECT * FROM s2 WHERE IssuerId IS NOT NULL AND IssuerId2 IS NOT NULL AND BusinessDate IS NOT NULL AND StateCode IS NOT NULL AND SourceName IS NOT NULL AND NetworkName IS NOT NULL AND NetworkURL IS NOT NULL AND custnum IS NOT NULL AND MarketCoverage IS NOT NULL AND DentalOnlyPlan IS NOT NULL
