WITH tx AS (
  SELECT line_id, (CASE WHEN value <> '' AND regexp_replace(value, ',+\z', '') = '' THEN []::VARCHAR[] ELSE string_split(regexp_replace(value, ',+\z', ''), ',') END) AS f FROM txn_lines
), t AS (
  SELECT line_id, f[1] AS txnid, f[2] AS txndate, f[3] AS custid, f[4] AS amount_text, f[5] AS category,
         f[6] AS product, f[7] AS city, f[8] AS state, f[9] AS spentby,
         TRY_CAST(f[4] AS DECIMAL(30,8)) AS amt, TRY_CAST(f[4] AS DOUBLE) AS amount
  FROM tx WHERE len(f) >= 9
), bought AS (
  SELECT DISTINCT custid, product FROM t WHERE custid <> '' AND product <> ''
), buyers AS (
  SELECT product, count(*) AS n FROM bought GROUP BY product
), pairs AS (
  SELECT a.product AS product_a, b.product AS product_b, count(*) AS customers
  FROM bought a JOIN bought b ON a.custid = b.custid AND a.product < b.product GROUP BY ALL
)
SELECT product_a, product_b, customers,
       customers::DOUBLE * (SELECT count(DISTINCT custid) FROM bought) / (a.n::DOUBLE * b.n) AS lift
FROM pairs JOIN buyers a ON a.product = product_a JOIN buyers b ON b.product = product_b
