-- uses: star
SELECT * FROM dim_product
