-- uses: star
WITH g AS (
  SELECT s.supplier_id, s.supplier_name, s.country, sum(f.total_price) AS supplier_revenue,
         sum(CAST(p.price * 100 AS BIGINT)) AS t, count(p.price) AS n
  FROM fact_sales f JOIN dim_supplier s ON f.supplier_id = s.supplier_id
  JOIN dim_product p ON f.product_id = p.product_id
  GROUP BY s.supplier_id, s.supplier_name, s.country
)
SELECT supplier_id, supplier_name, country, CAST(supplier_revenue AS DOUBLE) AS supplier_revenue,
       CAST(sign(t) * ((2 * abs(t) * 10000 + n) // (2 * nullif(n, 0))) / 1000000.0 AS DOUBLE) AS avg_product_price
FROM g
ORDER BY supplier_revenue DESC NULLS LAST, supplier_id ASC NULLS LAST
LIMIT 5
