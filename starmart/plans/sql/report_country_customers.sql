-- uses: star
SELECT country, count(*) AS country_customers_count FROM dim_customer GROUP BY country
