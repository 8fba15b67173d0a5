-- uses: star
SELECT * FROM dim_customer
