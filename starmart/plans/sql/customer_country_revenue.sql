-- uses: star
SELECT c.country, count(DISTINCT f.customer_id) AS customers, count(*) AS sales,
       CAST(sum(f.total_price) AS DOUBLE) AS revenue
FROM fact_sales f JOIN dim_customer c ON f.customer_id = c.customer_id
GROUP BY c.country
