-- uses: star
SELECT CAST(year(sale_date) AS INTEGER) AS year, CAST(month(sale_date) AS INTEGER) AS month,
       CAST(sum(total_price) AS DOUBLE) AS monthly_revenue, avg(CAST(quantity AS DOUBLE)) AS avg_order_size
FROM fact_sales
GROUP BY 1, 2
ORDER BY 1 ASC NULLS FIRST, 2 ASC NULLS FIRST
