-- uses: star
SELECT s.country, CAST(sum(f.total_price) AS DOUBLE) AS country_revenue
FROM fact_sales f JOIN dim_store s ON f.store_id = s.store_id
GROUP BY s.country
