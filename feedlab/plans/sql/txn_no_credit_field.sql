WITH w AS (SELECT line_id, (CASE WHEN value <> '' AND regexp_replace(value, ',+\z', '') = '' THEN []::VARCHAR[] ELSE string_split(regexp_replace(value, ',+\z', ''), ',') END) AS fields FROM txn_lines)
SELECT line_id, fields FROM w WHERE NOT list_contains(fields, 'credit')
