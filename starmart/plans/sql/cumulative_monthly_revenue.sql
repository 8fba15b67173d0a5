-- uses: star
WITH m AS (
  SELECT CAST(year(sale_date) AS INTEGER) AS year, CAST(month(sale_date) AS INTEGER) AS month, sum(total_price) AS r
  FROM fact_sales WHERE sale_date IS NOT NULL GROUP BY 1, 2
)
SELECT year, month, CAST(r AS DOUBLE) AS monthly_revenue,
       CAST(sum(r) OVER (ORDER BY year, month ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DOUBLE) AS running_revenue
FROM m
