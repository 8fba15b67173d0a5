-- uses: star
SELECT s.city, CAST(sum(f.total_price) AS DOUBLE) AS city_revenue
FROM fact_sales f JOIN dim_store s ON f.store_id = s.store_id
GROUP BY s.city
