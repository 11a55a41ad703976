WITH w AS (SELECT line_id, value, (CASE WHEN value <> '' AND regexp_replace(value, ',+\z', '') = '' THEN []::VARCHAR[] ELSE string_split(regexp_replace(value, ',+\z', ''), ',') END) AS f FROM emp_lines)
SELECT line_id, CAST(length(value) AS INTEGER) AS length, CAST(len(f) AS INTEGER) AS numcols FROM w
