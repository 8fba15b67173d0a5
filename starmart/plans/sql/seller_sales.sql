-- uses: star
WITH g AS (
  SELECT s.seller_id, s.first_name, s.last_name, s.email, count(*) AS sales, CAST(sum(f.quantity) AS BIGINT) AS units,
         sum(f.total_price) AS revenue, sum(CAST(f.total_price * 100 AS BIGINT)) AS t, count(f.total_price) AS n
  FROM fact_sales f JOIN dim_seller s ON f.seller_id = s.seller_id
  GROUP BY 1, 2, 3, 4
)
SELECT seller_id, first_name, last_name, email, sales, units, CAST(revenue AS DOUBLE) AS revenue,
       CAST(sign(t) * ((2 * abs(t) * 10000 + n) // (2 * nullif(n, 0))) / 1000000.0 AS DOUBLE) AS avg_check
FROM g
