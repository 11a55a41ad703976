WITH w AS (SELECT line_id, (CASE WHEN value <> '' AND regexp_replace(value, ',+\z', '') = '' THEN []::VARCHAR[] ELSE string_split(regexp_replace(value, ',+\z', ''), ',') END) AS f FROM emp_lines)
SELECT line_id, f[1] AS name, f[2] AS city, (CASE WHEN regexp_full_match(regexp_replace(f[3], '\A[\x00-\x20]+|[\x00-\x20]+\z', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(f[3], '\A[\x00-\x20]+|[\x00-\x20]+\z', '', 'g') AS INTEGER) END) AS amt FROM w WHERE len(f) >= 2 AND upper(f[2]) = 'CHENNAI'
