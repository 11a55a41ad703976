WITH tx AS (
  SELECT line_id, (CASE WHEN value <> '' AND regexp_replace(value, ',+\z', '') = '' THEN []::VARCHAR[] ELSE string_split(regexp_replace(value, ',+\z', ''), ',') END) AS f FROM txn_lines
), t AS (
  SELECT line_id, f[1] AS txnid, f[2] AS txndate, f[3] AS custid, f[4] AS amount_text, f[5] AS category,
         f[6] AS product, f[7] AS city, f[8] AS state, f[9] AS spentby,
         TRY_CAST(f[4] AS DECIMAL(30,8)) AS amt, TRY_CAST(f[4] AS DOUBLE) AS amount
  FROM tx WHERE len(f) >= 9
), m AS (SELECT state, strftime(CASE WHEN regexp_full_match(txndate, '[0-9]{2}-[0-9]{2}-[0-9]{4}') THEN try_strptime(txndate, '%m-%d-%Y') END, '%Y-%m') AS month, amt FROM t)
SELECT state, month, count(*) AS txns, CAST(sum(amt) AS DOUBLE) AS total_amount FROM m GROUP BY state, month
