WITH tx AS (
  SELECT line_id, (CASE WHEN value <> '' AND regexp_replace(value, ',+\z', '') = '' THEN []::VARCHAR[] ELSE string_split(regexp_replace(value, ',+\z', ''), ',') END) AS f FROM txn_lines
), t AS (
  SELECT line_id, f[1] AS txnid, f[2] AS txndate, f[3] AS custid, f[4] AS amount_text, f[5] AS category,
         f[6] AS product, f[7] AS city, f[8] AS state, f[9] AS spentby,
         TRY_CAST(f[4] AS DECIMAL(30,8)) AS amt, TRY_CAST(f[4] AS DOUBLE) AS amount
  FROM tx WHERE len(f) >= 9
), dated AS (
  SELECT custid, upper(regexp_replace(state, '\A[\x00-\x20]+|[\x00-\x20]+\z', '', 'g')) AS state, txnid,
         TRY_CAST(txndate[7:10] || '-' || txndate[1:2] || '-' || txndate[4:5] AS DATE) AS d
  FROM t WHERE custid <> '' AND regexp_full_match(txndate, '[0-9]{2}-[0-9]{2}-[0-9]{4}')
), months AS (
  SELECT custid, strftime(d, '%Y-%m') AS month, arg_max(state, (d, txnid, state)) AS state FROM dated WHERE d IS NOT NULL GROUP BY ALL
), marked AS (
  SELECT *, month = max(month) OVER (PARTITION BY custid) AS ends, month = max(month) OVER () AS latest FROM months
)
SELECT state, month, count(*) AS active, count(*) FILTER (ends) AS stopped, count(*) FILTER (ends) / count(*) AS stopped_share
FROM marked WHERE NOT latest GROUP BY state, month
