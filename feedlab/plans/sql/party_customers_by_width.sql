WITH w AS (SELECT line_id, (CASE WHEN value <> '' AND regexp_replace(value, ',+\z', '') = '' THEN []::VARCHAR[] ELSE string_split(regexp_replace(value, ',+\z', ''), ',') END) AS f FROM party_lines)
SELECT line_id, f[1] AS custid, f[2] AS fname, f[3] AS lname, f[4] AS age, f[5] AS prof FROM w WHERE len(f) = 5
