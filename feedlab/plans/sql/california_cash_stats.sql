WITH tx AS (
  SELECT line_id, (CASE WHEN value <> '' AND regexp_replace(value, ',+\z', '') = '' THEN []::VARCHAR[] ELSE string_split(regexp_replace(value, ',+\z', ''), ',') END) AS f FROM txn_lines
), t AS (
  SELECT line_id, f[1] AS txnid, f[2] AS txndate, f[3] AS custid, f[4] AS amount_text, f[5] AS category,
         f[6] AS product, f[7] AS city, f[8] AS state, f[9] AS spentby,
         TRY_CAST(f[4] AS DECIMAL(30,8)) AS amt, TRY_CAST(f[4] AS DOUBLE) AS amount
  FROM tx WHERE len(f) >= 9
), c AS (SELECT amt FROM t WHERE state = 'California' AND spentby = 'cash' AND amt IS NOT NULL)
SELECT CAST(sum(amt) AS DOUBLE) AS total, count(amt) AS cnt, CAST(min(amt) AS DOUBLE) AS min_amount, CAST(max(amt) AS DOUBLE) AS max_amount,
       CAST(sum(amt) AS DOUBLE) / nullif(count(amt), 0) AS mean_amount,
       CAST(sum(amt) FILTER (WHERE amt > 20) AS DOUBLE) AS sum_above_20, CAST(sum(amt) FILTER (WHERE amt > 30) AS DOUBLE) AS sum_above_30 FROM c
