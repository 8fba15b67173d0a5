-- uses: star
WITH months AS (
  SELECT year(sale_date) AS y, month(sale_date) AS m, sum(total_price) AS revenue
  FROM fact_sales WHERE sale_date IS NOT NULL GROUP BY ALL)
SELECT CAST(m AS int) AS month, count(*) AS years, avg(revenue) AS avg_revenue,
       avg(revenue) / nullif((SELECT avg(revenue) FROM months), 0) AS seasonal_index
FROM months GROUP BY m
