-- uses: star
SELECT p.category, CAST(sum(f.total_price) AS DOUBLE) AS category_revenue
FROM fact_sales f JOIN dim_product p ON f.product_id = p.product_id
GROUP BY p.category
