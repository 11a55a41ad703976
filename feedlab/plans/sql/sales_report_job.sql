WITH tx AS (
  SELECT CASE WHEN value <> '' AND regexp_replace(value, ',+\z', '') = '' THEN []::VARCHAR[] ELSE string_split(regexp_replace(value, ',+\z', ''), ',') END AS f FROM txn_lines
), pc AS (
  SELECT CASE WHEN value <> '' AND regexp_replace(value, ',+\z', '') = '' THEN []::VARCHAR[] ELSE string_split(regexp_replace(value, ',+\z', ''), ',') END AS f FROM party_lines
), prof AS (
  SELECT f[1] AS custid, max(f[5]) AS prof FROM pc WHERE len(f) = 5 GROUP BY f[1]
), t AS (
  SELECT f[7] AS city, f[8] AS state, f[9] AS spentby, prof, TRY_CAST(f[4] AS DECIMAL(30,8)) AS amt
  FROM tx LEFT JOIN prof ON prof.custid = f[3] WHERE len(f) >= 9
), items AS (
  SELECT 'city' AS report, city AS item, amt FROM t
  UNION ALL SELECT 'spentby', spentby, amt FROM t
  UNION ALL SELECT 'profession', prof, amt FROM t
)
SELECT report, item, count(*) AS txns, CAST(sum(amt) AS DOUBLE) AS total_amount, CAST(min(amt) AS DOUBLE) AS min_amount,
       CAST(max(amt) AS DOUBLE) AS max_amount, CAST(sum(amt) AS DOUBLE) / count(amt) AS mean_amount
FROM items GROUP BY report, item
UNION ALL
SELECT 'california_cash', NULL, count(*), CAST(sum(amt) AS DOUBLE), CAST(min(amt) AS DOUBLE), CAST(max(amt) AS DOUBLE),
       CASE WHEN count(amt) > 0 THEN CAST(sum(amt) AS DOUBLE) / count(amt) END
FROM t WHERE state = 'California' AND spentby = 'cash'
