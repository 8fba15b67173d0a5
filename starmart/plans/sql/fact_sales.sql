-- uses: star
SELECT * FROM fact_sales
