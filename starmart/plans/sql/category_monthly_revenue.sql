-- uses: star
SELECT p.category, CAST(year(f.sale_date) AS INTEGER) AS year, CAST(month(f.sale_date) AS INTEGER) AS month,
       CAST(sum(f.total_price) AS DOUBLE) AS revenue, CAST(sum(f.quantity) AS BIGINT) AS units
FROM fact_sales f JOIN dim_product p ON f.product_id = p.product_id
GROUP BY 1, 2, 3
