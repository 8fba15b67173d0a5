-- uses: star
SELECT CAST(year(sale_date) AS INTEGER) AS year, CAST(sum(total_price) AS DOUBLE) AS yearly_revenue
FROM fact_sales
GROUP BY 1
