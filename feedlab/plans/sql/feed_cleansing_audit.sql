WITH fl AS (
  SELECT line_id, file_name, line_no, regexp_replace(value, '\r\z', '') AS text FROM feed_lines
), firsts AS (
  SELECT file_name, arg_min(text, line_no) AS first_line FROM fl GROUP BY file_name
), tr AS (
  SELECT fl.*, f.first_line, regexp_replace(fl.text, '\A[\x00-\x20]+|[\x00-\x20]+\z', '', 'g') AS trimmed FROM fl JOIN firsts f USING (file_name)
), sp AS (
  SELECT *, (CASE WHEN trimmed <> '' AND regexp_replace(trimmed, ',+\z', '') = '' THEN []::VARCHAR[] ELSE string_split(regexp_replace(trimmed, ',+\z', ''), ',') END) AS fields FROM tr
), ty AS (
  SELECT *, CASE WHEN numcols = 10 THEN (CASE WHEN regexp_full_match(regexp_replace(fields[1], '\A[\x00-\x20]+|[\x00-\x20]+\z', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(fields[1], '\A[\x00-\x20]+|[\x00-\x20]+\z', '', 'g') AS INTEGER) END) END AS IssuerId, CASE WHEN numcols = 10 THEN (CASE WHEN regexp_full_match(regexp_replace(fields[2], '\A[\x00-\x20]+|[\x00-\x20]+\z', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(fields[2], '\A[\x00-\x20]+|[\x00-\x20]+\z', '', 'g') AS INTEGER) END) END AS IssuerId2, CASE WHEN numcols = 10 THEN (CASE WHEN regexp_full_match(fields[3], '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(fields[3] AS DATE) END) END AS BusinessDate, CASE WHEN numcols = 10 THEN fields[4] END AS StateCode, CASE WHEN numcols = 10 THEN fields[5] END AS SourceName, CASE WHEN numcols = 10 THEN fields[6] END AS NetworkName, CASE WHEN numcols = 10 THEN fields[7] END AS NetworkURL, CASE WHEN numcols = 10 THEN (CASE WHEN regexp_full_match(regexp_replace(fields[8], '\A[\x00-\x20]+|[\x00-\x20]+\z', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(fields[8], '\A[\x00-\x20]+|[\x00-\x20]+\z', '', 'g') AS INTEGER) END) END AS custnum, CASE WHEN numcols = 10 THEN fields[9] END AS MarketCoverage, CASE WHEN numcols = 10 THEN fields[10] END AS DentalOnlyPlan
  FROM (SELECT *, len(fields) AS numcols FROM sp)
), staged AS (
  SELECT *, CASE WHEN text = first_line THEN 'header'
                 WHEN contains(text, 'footer count is') THEN 'footer'
                 WHEN trimmed = '' THEN 'blank'
                 WHEN numcols <> 10 OR IssuerId IS NULL OR IssuerId2 IS NULL THEN 'reject'
                 ELSE 'accepted' END AS stage
  FROM ty
), accepted AS (
  SELECT line_id, file_name, IssuerId, IssuerId2, BusinessDate, StateCode, SourceName, NetworkName, NetworkURL, custnum, MarketCoverage, DentalOnlyPlan FROM staged WHERE stage = 'accepted'
), per_file AS (
  SELECT file_name, count(*) AS lines_in, count(*) FILTER (WHERE stage <> 'header') AS after_header,
    count(*) FILTER (WHERE stage NOT IN ('header', 'footer')) AS after_footer,
    count(*) FILTER (WHERE stage IN ('reject', 'accepted')) AS after_blank,
    count(*) FILTER (WHERE stage IN ('reject', 'accepted') AND numcols = 10) AS width_ok,
    count(*) FILTER (WHERE stage = 'accepted') AS accepted
  FROM staged GROUP BY file_name
), both_ AS (
  SELECT * FROM per_file
  UNION ALL
  SELECT NULL, sum(lines_in), sum(after_header), sum(after_footer), sum(after_blank), sum(width_ok), sum(accepted) FROM per_file
)
SELECT file_name, CAST(lines_in AS BIGINT) AS lines_in, CAST(after_header AS BIGINT) AS after_header, CAST(after_footer AS BIGINT) AS after_footer,
       CAST(after_blank AS BIGINT) AS after_blank, CAST(width_ok AS BIGINT) AS width_ok, CAST(accepted AS BIGINT) AS accepted,
       CAST(lines_in - accepted AS BIGINT) AS removed FROM both_
