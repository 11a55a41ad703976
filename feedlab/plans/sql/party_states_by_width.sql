WITH w AS (SELECT line_id, (CASE WHEN value <> '' AND regexp_replace(value, ',+\z', '') = '' THEN []::VARCHAR[] ELSE string_split(regexp_replace(value, ',+\z', ''), ',') END) AS f FROM party_lines)
SELECT line_id, f[1] AS statecode, f[2] AS state FROM w WHERE len(f) = 2
