WITH pl AS (
  SELECT line_id, regexp_replace(value, '\r\z', '') AS text FROM party_lines
), ptok AS (
  SELECT line_id, list_transform(regexp_extract_all(text || ',', '("(?:[^"]|"")*"|[^,"]*),', 1), lambda v: CASE WHEN v = '' THEN NULL WHEN length(v) >= 2 AND v LIKE '"%"' THEN replace(v[2:-2], '""', '"') ELSE v END) AS tok FROM pl WHERE regexp_replace(text, '\A[\x00-\x20]+|[\x00-\x20]+\z', '', 'g') <> ''
), posn AS (
  SELECT line_id, tok[1] AS c1, tok[2] AS c2, tok[3] AS c3, tok[4] AS c4, tok[5] AS c5 FROM ptok
), customers AS (
  SELECT line_id, (CASE WHEN regexp_full_match(regexp_replace(c1, '\A[\x00-\x20]+|[\x00-\x20]+\z', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(c1, '\A[\x00-\x20]+|[\x00-\x20]+\z', '', 'g') AS INTEGER) END) AS custid, c2 AS fname, c3 AS lname, (CASE WHEN regexp_full_match(regexp_replace(c4, '\A[\x00-\x20]+|[\x00-\x20]+\z', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(c4, '\A[\x00-\x20]+|[\x00-\x20]+\z', '', 'g') AS INTEGER) END) AS age, c5 AS prof
  FROM posn WHERE c3 IS NOT NULL AND c4 IS NOT NULL AND c5 IS NOT NULL
), states AS (
  SELECT line_id, c1 AS statecode, c2 AS state FROM posn WHERE c3 IS NULL AND c4 IS NULL AND c5 IS NULL
)
SELECT * FROM customers
