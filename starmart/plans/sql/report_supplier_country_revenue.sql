-- uses: star
SELECT s.country, CAST(sum(f.total_price) AS DOUBLE) AS country_revenue
FROM fact_sales f JOIN dim_supplier s ON f.supplier_id = s.supplier_id
GROUP BY s.country
