-- uses: star
WITH g AS (
  SELECT s.store_id, s.store_name, s.city, s.country, sum(f.total_price) AS store_revenue,
         sum(CAST(f.total_price * 100 AS BIGINT)) AS t, count(f.total_price) AS n
  FROM fact_sales f JOIN dim_store s ON f.store_id = s.store_id
  GROUP BY s.store_id, s.store_name, s.city, s.country
)
SELECT store_id, store_name, city, country, CAST(store_revenue AS DOUBLE) AS store_revenue,
       CAST(sign(t) * ((2 * abs(t) * 10000 + n) // (2 * nullif(n, 0))) / 1000000.0 AS DOUBLE) AS avg_check
FROM g
ORDER BY store_revenue DESC NULLS LAST, store_id ASC NULLS LAST
LIMIT 5
